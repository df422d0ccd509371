"""Jobs that load the typed tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger import loader
from simledger.functions import clock
from simledger.model import EVENTS, INSTALLS, PLANS, RATES, TABLES, TableSpec
from simledger.operators import integrity, loading
from simledger.plans.defaults import LOAD_TIME
from simledger.primitives.concurrency import parallel_map
from simledger.primitives.lookup import join_on, lookup_join
from simledger.primitives.rows import combine_single_rows, union_by_name
from simledger.session import setting
from simledger.sources.deliveries import list_files
from simledger.sources.scratch import materialize
from simledger.sources.stage import PLAN_UPDATES, Stage
from simledger.sources.warehouse import Warehouse

ROW_COUNT_NAMES = {
    RATES: "rate_card_rows",
    PLANS: "sim_plan_rows",
    INSTALLS: "profile_rows",
    EVENTS: "usage_event_rows",
}
RESELLER_EVENTS_TABLE = "reseller_usage_events"

# Each task keeps one file writer open per delivery and only falls back to sorting at this limit.
OPEN_DELIVERIES = 8


def list_stage(spark: SparkSession, stage_dir: str) -> DataFrame:
    """List the four expected feeds with their arrival status, size and modification time."""
    return Stage(spark, stage_dir).listing()


def _load(
    spark: SparkSession,
    stage_dir: str,
    spec: TableSpec,
    target: str | None,
    load_time: datetime | None,
) -> DataFrame:
    df = Stage(spark, stage_dir).conformed(spec)
    return loader.load_table(Warehouse(spark, target), spec, df, load_time)


def load_rate_card(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    load_time: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Overwrite the rate card, converting validity to dates and rejecting rates with no bundle."""
    return _load(spark, stage_dir, RATES, target, load_time)


def load_plan_history(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    load_time: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Overwrite the plan history table, rejecting rows that are missing a SIM or a bundle."""
    return _load(spark, stage_dir, PLANS, target, load_time)


def load_profile_installation(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    load_time: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Overwrite the installations table, renaming columns and rejecting rows with no profile."""
    return _load(spark, stage_dir, INSTALLS, target, load_time)


def load_usage_events(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Overwrite the fact table, keeping duplicates and assigning each row a surrogate key."""
    return _load(spark, stage_dir, EVENTS, target, load_time)


def _count_table_rows(tables: Sequence[DataFrame]) -> DataFrame:
    return combine_single_rows(
        df.agg(F.count("*").alias(ROW_COUNT_NAMES[spec]))
        for spec, df in zip(TABLES, tables)
    )


def row_counts(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Count the rows in the four staged feeds, for reconciliation with post-load counts."""
    return _count_table_rows(list(Stage(spark, stage_dir).raw_tables().values()))


def load_all_tables(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    load_time: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Recreate and load the four typed tables, and return their row counts.

    Every feed's schema is validated before any table is modified.
    """
    feeds = Stage(spark, stage_dir).feeds()
    warehouse = Warehouse(spark, target)
    load_time = load_time or clock.utc_now()

    def create_and_load(spec: TableSpec) -> DataFrame:
        loader.create_table(warehouse, spec)
        return loader.load_table(
            warehouse, spec, feeds.of(spec), load_time, append=True
        )

    return _count_table_rows(parallel_map(spark, create_and_load, TABLES))


def write_clustered_tables(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    load_time: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Write the four tables clustered for lookups, and summarise each event date partition."""
    feeds = Stage(spark, stage_dir).feeds()
    warehouse = Warehouse(spark, target)
    load_time = load_time or clock.utc_now()
    parallel_map(
        spark,
        lambda s: loader.write_clustered(warehouse, s, feeds.of(s), load_time),
        TABLES,
    )
    return (
        warehouse.table(EVENTS.name)
        .read()
        .groupBy("event_date", "pid")
        .agg(F.count("*").alias("rows"), F.sum("mb").alias("mb"))
        .groupBy("event_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("pid").alias("profiles"),
            F.min("pid").alias("min_pid"),
            F.max("pid").alias("max_pid"),
            F.sum("mb").alias("total_mb"),
        )
    )


def publish_consistent_tables(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Overwrite the four tables with rows that pass foreign key checks, and quarantine the rest.

    Parent tables load first, so a row is also rejected if all its parent rows were. Each run
    revalidates every row. Returns row counts by feed and load outcome.
    """
    feeds = Stage(spark, stage_dir).feeds()
    warehouse = Warehouse(spark, target)
    load_time = load_time or clock.utc_now()
    outcome_counts = []
    for spec in TABLES:
        checked = integrity.add_rejection_reason(
            feeds.of(spec), spec, feeds.of, warehouse.conformed
        )
        rejected = checked.filter(F.isnotnull("reason")).select(
            *spec.delivered_columns, "reason"
        )
        quarantine = warehouse.publish(f"{spec.name}_quarantine", rejected)
        table = warehouse.table(spec.name)
        loader.replace_rows(table, spec, checked.filter(F.isnull("reason")), load_time)
        outcome_counts.append(
            integrity.count_load_outcomes(spec, table.read(), quarantine)
        )
    return union_by_name(outcome_counts)


def append_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    target: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Incrementally append the usage files under a landing folder, skipping those already loaded.

    Files are identified by relative path and are not modified. Names that start with a dot or an
    underscore are skipped; any other file must be Parquet with all the usage columns.
    Returns the fact table's ``new_files``, ``added_rows`` and ``stored_rows`` counts.
    """
    warehouse = Warehouse(spark, target)
    table = warehouse.table(EVENTS.name)
    if not table.exists():
        loader.create_table(warehouse, EVENTS)
    rows_before = table.properties()["row_count"]
    new_files = loader.append_new_files(warehouse, landing_dir, load_time)
    rows_after = table.properties()["row_count"]
    return spark.range(1, numPartitions=1).selectExpr(
        f"{new_files}L as new_files",
        f"{rows_after - rows_before}L as added_rows",
        f"{rows_after}L as stored_rows",
    )


def append_usage_deliveries(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    load_time: datetime | None = LOAD_TIME,
    cutoffs: Sequence[datetime] = (datetime(2024, 3, 1), datetime(2024, 4, 1)),
    offered: Sequence[int] | None = None,
) -> DataFrame:
    """Append deliveries to the fact table one at a time, and summarise what each one added.

    New usage files are staged and partitioned into deliveries, one per load time range between
    ``cutoffs``. Deliveries are appended in the order given by ``offered``, which defaults to all
    of them in ascending order. Appends are idempotent: repeating a delivery adds no rows.
    """
    stage = Stage(spark, stage_dir)
    warehouse = Warehouse(spark, target)
    inbox = warehouse.table("inbox/usage_deliveries")
    seen = inbox.inputs()
    if new_files := [
        f for f in stage.event_parts().values() if (f.name or f.version) not in seen
    ]:
        delivery_col = loading.delivery_number(F.col("ld_us"), cutoffs).alias(
            "delivery"
        )
        new_events = stage.events_in(new_files).select(
            *EVENTS.delivered_columns, delivery_col
        )
        write = (
            inbox.append
            if seen
            else partial(inbox.overwrite, partition_by=["delivery"])
        )
        with setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_DELIVERIES)
        ):
            write(new_events, inputs=[file.name or file.version for file in new_files])
    staged_files = [
        file for folder in inbox.paths() for file in list_files(spark, folder)
    ]
    for delivery in offered or range(1, len(cutoffs) + 2):
        files_by_name = {
            f.name: f
            for f in staged_files
            if f.name.startswith(f"delivery={delivery}/")
        }
        loader.append_files(warehouse, files_by_name, load_time)

    table = warehouse.table(EVENTS.name)
    stored_events = (
        table if table.exists() else loader.create_table(warehouse, EVENTS)
    ).read()
    delivery_col = loading.delivery_number(clock.to_micros("ld_dttm"), cutoffs)
    return loading.summarize_deliveries(
        stored_events.withColumn("delivery", delivery_col)
    )


def load_plans_with_updates(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    load_time: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Overwrite the plan history table, then append the plan updates without merging them."""
    stage = Stage(spark, stage_dir)
    warehouse = Warehouse(spark, target)
    updates = stage.plan_updates()
    required_cols = PLANS.required_from_feed
    loader.load_table(warehouse, PLANS, stage.plans(), load_time)
    table = warehouse.table(PLANS.name)
    valid_updates = loader.quarantine_invalid_rows(
        warehouse, PLAN_UPDATES, PLANS, updates, required_cols
    )
    loader.append_rows(table, PLANS, valid_updates, load_time)
    return table.read()


def add_surrogate_key(spark: SparkSession, stage_dir: str, start: int = 1) -> DataFrame:
    """Assign consecutive IDs to all usage events in a deterministic order."""
    return loading.add_sequential_event_ids(Stage(spark, stage_dir).events(), start)


def load_text_usage(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    load_time: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Load the reseller text feed, and quarantine rows with unparseable numbers or timestamps.

    Returns all rows, with values parsed where possible; ``bad_field`` is null for loaded rows.
    """
    warehouse = Warehouse(spark, target)
    text_events = (
        Stage(spark, stage_dir)
        .text_events()
        .withColumn("bad_field", loading.first_invalid_field())
    )
    table = warehouse.table(RESELLER_EVENTS_TABLE)
    valid_events = loading.parse_text_events(text_events.filter(F.isnull("bad_field")))
    loader.replace_rows(table, EVENTS, valid_events, load_time)
    quarantine = warehouse.publish(
        "reseller_usage_quarantine", text_events.filter(F.isnotnull("bad_field"))
    )
    all_events = union_by_name([table.read(), loading.parse_text_events(quarantine)])
    return all_events.select(*EVENTS.delivered_columns, "bad_field")


def all_or_nothing_load(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    load_time: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Load each reseller's delivery in full, or reject all of it if any value fails to parse."""
    warehouse = Warehouse(spark, target)
    text_events = Stage(spark, stage_dir).text_events()
    validation_results = materialize(loading.validate_deliveries(text_events))
    valid_sources = validation_results.filter(F.col("status") == "loaded").select(
        "src_nm"
    )
    valid_events = lookup_join(
        text_events, valid_sources, ["src_nm"], "semi", nulls_match=True
    )
    table = warehouse.table(RESELLER_EVENTS_TABLE)
    loader.replace_rows(
        table, EVENTS, loading.parse_text_events(valid_events), load_time
    )

    stored_counts = (
        table.read().groupBy("src_nm").agg(F.count("*").alias("stored_rows"))
    )
    outcomes = join_on(
        validation_results, stored_counts, ["src_nm"], "left", nulls_match=True
    )
    return warehouse.publish("delivery_outcomes", outcomes.fillna({"stored_rows": 0}))
