"""Create and load the typed warehouse tables."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.model import EVENT_DATE, EVENTS, INSTALLS, PLANS, RATES, TableSpec
from simledger.operators.loading import (
    add_audit_columns,
    add_event_ids,
    find_incomplete_rows,
)
from simledger.operators.plan_history import VERSION_COLUMNS
from simledger.operators.plan_updates import merge_versions
from simledger.primitives.ordering import sort_balanced
from simledger.primitives.rows import all_not_null
from simledger.sources.deliveries import DeliveredFile, list_files, read_conformed
from simledger.sources.scratch import materialize
from simledger.sources.stage import PLAN_UPDATES
from simledger.sources.table import Table
from simledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Sort order of each table's files, so that Parquet statistics enable data skipping without indexes.
CLUSTER_COLUMNS = {
    EVENTS: (EVENT_DATE, "pid", "evt_dttm"),
    PLANS: ("asset_id", "eff_dttm"),
    INSTALLS: ("sim", "start_ts"),
    RATES: ("bundle_id", "beg_dttm"),
}


def build_table_rows(
    rows: DataFrame,
    spec: TableSpec,
    load_time: datetime | None = None,
    last_event_id: int = 0,
) -> DataFrame:
    """Conform rows to the table schema, generating surrogate keys and audit timestamps.

    Other missing columns are filled with null. A null in a required column raises at write time.
    """
    rows = add_audit_columns(rows, load_time)
    if spec is EVENTS:
        rows = add_event_ids(rows, last_event_id)
    columns = []
    for field in spec.schema:
        value = F.col(field.name) if field.name in rows.columns else F.lit(None)
        if not field.nullable:
            value = F.coalesce(
                value, F.raise_error(f"{spec.name}.{field.name} must not be null")
            )
        columns.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*columns)


def _cluster_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Sort rows by the table's clustering columns, adding the date partition column for events.

    Rows are range-partitioned rather than split by date, so a skewed day or profile is spread
    across tasks.
    """
    if spec is EVENTS:
        rows = rows.withColumn(EVENT_DATE, F.to_date("evt_dttm"))
    return sort_balanced(rows, CLUSTER_COLUMNS[spec])


def _build_table_properties(spec: TableSpec, previous_properties: dict) -> dict:
    """Build a typed table's post-write properties from its previous ones."""
    properties = {
        "constraints": spec.constraints,
        "row_count": F.count("*") + previous_properties.get("row_count", 0),
    }
    if spec is EVENTS:
        last_event_id = F.lit(previous_properties.get("last_event_id", 0))
        properties["last_event_id"] = F.greatest(F.max("event_id"), last_event_id)
    return properties


def create_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Create or replace an empty typed table and store its declared constraints with it."""
    table = warehouse.table(spec.name)
    table.create(spec.schema, constraints=spec.constraints, row_count=0)
    return table


def append_rows(
    table: Table,
    spec: TableSpec,
    rows: DataFrame,
    load_time: datetime | None = None,
    **notes,
) -> None:
    """Append rows in the table's layout. New event ids start above its high-water mark."""
    snapshot = table.current()
    table_rows = build_table_rows(
        rows, spec, load_time, snapshot.properties.get("last_event_id", 0)
    )
    if EVENT_DATE in snapshot.partition_by:
        table_rows = _cluster_rows(table_rows, spec)
    table.append(
        table_rows, **_build_table_properties(spec, snapshot.properties), **notes
    )


def replace_rows(
    table: Table, spec: TableSpec, rows: DataFrame, load_time: datetime | None = None
) -> None:
    """Atomically create or replace a typed table with ``rows``."""
    table.overwrite(
        build_table_rows(rows, spec, load_time), **_build_table_properties(spec, {})
    )


def get_reject_table(warehouse: Warehouse, feed: str) -> Table:
    return warehouse.table(f"{feed}_rejects")


def quarantine_invalid_rows(
    warehouse: Warehouse,
    feed: str,
    spec: TableSpec,
    rows: DataFrame,
    required: Sequence[str],
) -> DataFrame:
    """Write rows with a null in a required column to the reject table and return the valid rows."""
    if required:
        get_reject_table(warehouse, feed).overwrite(
            find_incomplete_rows(rows, spec, required)
        )
    return rows.filter(all_not_null(*required))


def load_table(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    load_time: datetime | None = None,
    append: bool = False,
) -> DataFrame:
    """Load a conformed feed into its table, log the row count, and return the table's contents."""
    table = warehouse.table(spec.name)
    valid_rows = quarantine_invalid_rows(
        warehouse, spec.name, spec, rows, spec.required_from_feed
    )
    write = append_rows if append else replace_rows
    write(table, spec, valid_rows, load_time)
    log.info("%s: %d rows stored", spec.name, table.properties()["row_count"])
    return table.read()


def append_files(
    warehouse: Warehouse,
    files_by_name: Mapping[str, DeliveredFile],
    load_time: datetime | None = None,
) -> int:
    """Append usage files not yet ingested into the fact table, and return the number of new files.

    Files are tracked by name. The names are committed atomically with the rows, so an interrupted
    load can't leave the two out of sync.
    """
    table = warehouse.table(EVENTS.name)
    if new_names := sorted(files_by_name.keys() - table.inputs()):
        rows = read_conformed(
            warehouse.spark, [files_by_name[name] for name in new_names], EVENTS
        )
        append_rows(table, EVENTS, rows, load_time, inputs=new_names)
    log.info(
        "%d new files; %d rows stored",
        len(new_names),
        table.properties().get("row_count", 0),
    )
    return len(new_names)


def append_new_files(
    warehouse: Warehouse, folder: str, load_time: datetime | None = None
) -> int:
    """Run ``append_files`` on all files under a folder, keyed by relative path."""
    files = list_files(warehouse.spark, folder)
    return append_files(
        warehouse, {file.name or file.path: file for file in files}, load_time
    )


def validate_plan_updates(
    warehouse: Warehouse, updates: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Quarantine updates with a null version column and return the rest with audit columns."""
    valid_updates = quarantine_invalid_rows(
        warehouse, PLAN_UPDATES, PLANS, updates, VERSION_COLUMNS
    )
    return add_audit_columns(valid_updates, load_time)


def merge_plans(
    warehouse: Warehouse, updates: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Merge updates into the stored plan history and return the result with each row's ``action``.

    A load accepts rows without a start time. These are not valid plan versions, so they are
    appended to the history's reject table here, once per table version.
    """
    table = warehouse.table(PLANS.name)
    reject_table = get_reject_table(warehouse, PLANS.name)
    history = warehouse.plans()
    table_version = f"version {table.current().number}"
    if table_version not in reject_table.inputs():
        reject_table.append(
            find_incomplete_rows(history, PLANS, VERSION_COLUMNS),
            inputs=[table_version],
        )
    valid_updates = validate_plan_updates(warehouse, updates, load_time)
    merged = materialize(merge_versions(history, valid_updates))
    replace_rows(table, PLANS, merged)
    return merged


def write_clustered(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    load_time: datetime | None = None,
) -> None:
    """Overwrite a table with its feed in clustering order. Events are partitioned by date."""
    valid_rows = quarantine_invalid_rows(
        warehouse, spec.name, spec, rows, spec.required_from_feed
    )
    clustered = _cluster_rows(build_table_rows(valid_rows, spec, load_time), spec)
    partition_by = [EVENT_DATE] if spec is EVENTS else []
    warehouse.table(spec.name).overwrite(
        clustered, partition_by, **_build_table_properties(spec, {})
    )
