"""Streaming jobs that ingest usage events, deduplicate them or match them to known profiles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from simledger import loader
from simledger.model import EVENTS
from simledger.operators.duplicates import DEDUP_ORDER, DUPLICATE_KEY
from simledger.primitives.lookup import lookup_join
from simledger.primitives.rows import all_not_null, union_by_name
from simledger.sources.conform import with_timestamps
from simledger.sources.scratch import materialize
from simledger.sources.table import Table
from simledger.sources.warehouse import Warehouse
from simledger.streaming.sinks import is_batch_pending, batch_writer, table_writer

FIRST_COPIES_TABLE = "first_usage_copies"
KNOWN_PROFILES_TABLE = "known_profiles"
PENDING_PROFILES_TABLE = "awaited_profiles"
RELEASED_USAGE_TABLE = "released_usage"
PENDING_USAGE_TABLE = "usage_held_for_profile"
NO_PROFILE_USAGE_TABLE = "usage_without_profile"


def load_usage(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append every event to the typed fact table with its batch's timestamp."""

    def append_batch(table: Table, batch_df: DataFrame, batch_id: int) -> None:
        loader.append_rows(table, EVENTS, batch_df, batch_id=batch_id)

    return table_writer(
        events.select(*EVENTS.delivered_columns), warehouse, EVENTS.name, append_batch
    )


def drop_duplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate an event stream. The state store retains every deduplication key.

    ``dropDuplicates`` shuffles all copies of a record to one task, and Spark does no map-side
    deduplication on a stream. Each Arrow batch is therefore deduplicated before the shuffle.
    """
    key = list(DUPLICATE_KEY)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                batch.select(key).append_column("row", np.arange(len(batch)))
            )
            first_rows = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    # State keys are compared as bytes, so normalize signed zeros and NaN bit patterns.
    normalized_mb = F.nanvl(F.col("mb") + 0.0, F.lit(float("nan")))
    locally_deduped_df = events.mapInArrow(deduplicate_batches, events.schema)
    return locally_deduped_df.withColumn("mb", normalized_mb).dropDuplicates(key)


def deduplicate(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each distinct record once, in the batch where it first appears."""
    deduped_df = drop_duplicate_events(events.select(*DUPLICATE_KEY, *DEDUP_ORDER))
    typed_df = with_timestamps(deduped_df, "evt_dttm", "ld_dttm").select(
        *EVENTS.delivered_columns
    )
    return table_writer(typed_df, warehouse, FIRST_COPIES_TABLE)


def match_profiles(
    events: DataFrame, installs: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Buffer each event until an installation of its profile has arrived, then release it.

    All tables are append-only. Pending events are reread only when a missing profile arrives, and
    only from the batches that referenced it. Events with a null profile ID can never be released,
    so they are written to a separate table.
    """
    (
        known_profiles,
        pending_profiles,
        released_usage,
        pending_usage,
        no_profile_usage,
    ) = map(
        warehouse.table,
        (
            KNOWN_PROFILES_TABLE,
            PENDING_PROFILES_TABLE,
            RELEASED_USAGE_TABLE,
            PENDING_USAGE_TABLE,
            NO_PROFILE_USAGE_TABLE,
        ),
    )

    def match_pending_events(new_profiles_df: DataFrame) -> list[DataFrame]:
        if not pending_profiles.exists():
            return []
        batches = (
            pending_profiles.read()
            .join(new_profiles_df, "pid", "semi")
            .select("held_in")
            .distinct()
            .collect()
        )
        candidates_df = pending_usage.read().filter(
            F.col("held_in").isin([row.held_in for row in batches])
        )
        return (
            [
                lookup_join(
                    candidates_df.drop("held_in"), new_profiles_df, ["pid"], "semi"
                )
            ]
            if batches
            else []
        )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Known profiles are committed last, so a retried batch finds the same new profiles.
        if not is_batch_pending(known_profiles, batch_id):
            return
        batch_profiles_df = batch_df.filter("installed").select("pid").distinct()
        existing_profiles_df = (
            known_profiles.read()
            if known_profiles.exists()
            else batch_profiles_df.limit(0)
        )
        new_profiles_df = materialize(
            batch_profiles_df.join(existing_profiles_df, "pid", "anti")
        )
        profiles_df = existing_profiles_df.union(new_profiles_df)
        usage_df = batch_df.filter(F.isnull("installed")).drop("installed")
        usage_with_pid_df = usage_df.filter(all_not_null("pid"))
        if is_batch_pending(no_profile_usage, batch_id):
            no_profile_usage.append(usage_df.filter(F.isnull("pid")), batch_id=batch_id)
        if is_batch_pending(released_usage, batch_id):
            matched_df = lookup_join(usage_with_pid_df, profiles_df, ["pid"], "semi")
            released_usage.append(
                union_by_name([matched_df, *match_pending_events(new_profiles_df)]),
                batch_id=batch_id,
            )
        if is_batch_pending(pending_usage, batch_id):
            unmatched_df = lookup_join(usage_with_pid_df, profiles_df, ["pid"], "anti")
            pending_usage.append(
                unmatched_df.withColumn("held_in", F.lit(batch_id)), batch_id=batch_id
            )
        if is_batch_pending(pending_profiles, batch_id):
            new_pending_df = pending_usage.read(pending_usage.current().folders[-1:])
            pending_profiles.append(
                new_pending_df.select("pid", "held_in").distinct(), batch_id=batch_id
            )
        known_profiles.append(new_profiles_df, batch_id=batch_id)

    installed_df = installs.filter(all_not_null("profile")).selectExpr(
        "profile as pid", "true as installed"
    )
    combined_df = union_by_name(
        [events.select(*EVENTS.delivered_columns), installed_df]
    )
    return batch_writer(combined_df, warehouse, RELEASED_USAGE_TABLE, route_batch)


def get_pending_events(warehouse: Warehouse) -> DataFrame:
    """Return the events that ``match_profiles`` has not released."""
    pending_df, profiles_df, no_profile_df = (
        warehouse.table(n).read()
        for n in (PENDING_USAGE_TABLE, KNOWN_PROFILES_TABLE, NO_PROFILE_USAGE_TABLE)
    )
    return lookup_join(
        pending_df.drop("held_in"), profiles_df, ["pid"], "anti"
    ).unionByName(no_profile_df)
