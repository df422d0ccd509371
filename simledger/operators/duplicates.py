"""Detect, measure and remove duplicate records.

Every step aggregates before shuffling, so even a heavily duplicated record is one row per task.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.functions.usage import usage_aggregates
from simledger.model import EVENTS
from simledger.operators.usage import usage_ranking_order
from simledger.primitives.lookup import get_hot_keys, lookup_join, add_salt
from simledger.primitives.ordering import (
    sessionize_spans,
    add_row_numbers,
    select_first_per_key,
)
from simledger.primitives.rows import all_not_null
from simledger.sources.conform import with_timestamps
from simledger.sources.scratch import materialize

# Rows that match on these columns are duplicates. Time is first as it decides most comparisons.
DUPLICATE_KEY = ("evt_us", "sid", "mb")

# Deduplication keeps the first row in ascending order of these columns.
DEDUP_ORDER = ("ld_us", "pid", "cc1", "cc2", "tech", "apn_nm", "src_nm")

# Duplicates conflict if they differ in any of these columns.
CONFLICT_FIELDS = ("pid", "cc1", "cc2", "tech", "apn_nm")

# Near duplicates are first sessionized within time blocks this many tolerance intervals wide.
_TOLERANCES_PER_BLOCK = 1024


def find_duplicate_keys(events: DataFrame) -> DataFrame:
    """Return each key that occurs more than once, with its ``duplicate_count``."""
    counts = events.groupBy(*DUPLICATE_KEY).agg(F.count("*").alias("duplicate_count"))
    return counts.filter(F.col("duplicate_count") > 1)


def rank_duplicate_groups(events: DataFrame) -> DataFrame:
    """Return duplicate groups, largest first."""
    groups = with_timestamps(find_duplicate_keys(events), "evt_dttm")
    report = groups.select("sid", "evt_dttm", "mb", "duplicate_count")
    # Most counts are 2; without extra sort keys those rows would all be sorted in one task.
    return report.orderBy(F.desc("duplicate_count"), "evt_dttm", "sid", "mb")


def summarize_duplicates(groups: DataFrame) -> DataFrame:
    """Count the excess rows (null if there are none) and the duplicate groups."""
    return groups.agg(
        F.sum(F.col("duplicate_count") - 1).alias("total_duplicate_rows"),
        F.count("*").alias("distinct_duplicate_groups"),
    )


def compute_duplicate_excess(events: DataFrame) -> DataFrame:
    """Return each duplicate group's row count and volume, excluding its first copy."""
    return with_timestamps(find_duplicate_keys(events), "evt_dttm").selectExpr(
        "sid",
        "evt_dttm",
        "mb",
        "duplicate_count - 1 as excess_rows",
        "mb * (duplicate_count - 1) as excess_mb",
    )


def count_duplicate_groups_by_size(events: DataFrame) -> DataFrame:
    """Count the duplicate groups of each size, as ``records``."""
    return (
        find_duplicate_keys(events)
        .groupBy("duplicate_count")
        .agg(F.count("*").alias("records"))
    )


def get_first_copies(
    events: DataFrame, order_by: Sequence[str] = DEDUP_ORDER
) -> DataFrame:
    """Deduplicate events, keeping the earliest-loaded copy and adding ``duplicate_count``.

    Callers that need only a prefix of ``DEDUP_ORDER`` can pass it as ``order_by``: those columns
    get the same values, and the remaining columns aren't shuffled.
    """
    duplicate_count = F.count("*").alias("duplicate_count")
    deduplicated = select_first_per_key(
        events, DUPLICATE_KEY, lowest=order_by, also=[duplicate_count]
    )
    return with_timestamps(deduplicated, "evt_dttm", "ld_dttm")


def flag_first_copies(events: DataFrame) -> DataFrame:
    """Return all events with each record's first copy flagged as ``kept``, in one full shuffle.

    Hot keys are salted and ranked across several tasks; only the first row per salt is reranked.
    """

    def flag_first_row(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.asc_nulls_last, DEDUP_ORDER)
        )
        return df.withColumn("kept", F.row_number().over(window) == 1)

    df = events.select(*DUPLICATE_KEY, *DEDUP_ORDER)
    first_pass = materialize(
        flag_first_row(
            add_salt(df, get_hot_keys(df, DUPLICATE_KEY)), *DUPLICATE_KEY, "_salt"
        )
    )
    needs_rerank = F.col("kept") & (F.col("_salts") > 1)
    flagged = first_pass.filter(~needs_rerank).union(
        flag_first_row(first_pass.filter(needs_rerank), *DUPLICATE_KEY)
    )
    return with_timestamps(flagged, "evt_dttm", "ld_dttm").select(
        *EVENTS.delivered_columns, "kept"
    )


def _has_conflicting_values(field: str) -> Column:
    return (F.min(field) != F.max(field)) | F.count(field).between(1, F.count("*") - 1)


def find_conflicting_duplicates(events: DataFrame) -> DataFrame:
    """Find duplicate groups with conflicting values, listing the affected columns in ``fields``.

    Duplicates are rare, so events are filtered to duplicate keys before any strings are compared.
    """
    duplicate_keys = materialize(find_duplicate_keys(events).select(*DUPLICATE_KEY))
    fields = F.concat_ws(
        ",", *(F.when(_has_conflicting_values(name), name) for name in CONFLICT_FIELDS)
    )
    return (
        lookup_join(events, duplicate_keys, DUPLICATE_KEY, "semi", nulls_match=True)
        .groupBy("sid", clock.to_timestamp("evt_us").alias("evt_dttm"), "mb")
        .agg(
            F.count("*").alias("duplicate_count"),
            fields.alias("fields"),
            F.count_distinct("src_nm").alias("sources"),
        )
        .filter(F.col("fields") != "")
    )


def _merge_spans(spans: DataFrame, gap_us: int) -> DataFrame:
    group_cols = ["mb", "sid", "part"]
    return (
        sessionize_spans(spans, group_cols, gap_us)
        .groupBy(*group_cols, F.col("burst_start").alias("first"))
        .agg(
            F.max("last").alias("last"),
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_times").alias("distinct_times"),
        )
    )


def find_near_duplicates(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Find sessions of events with the same SIM and volume and gaps of at most ``tolerance``.

    Events are first sessionized within time blocks, which spreads even one SIM and volume over many
    tasks. Only sessions near a block boundary are then merged across blocks.
    """
    gap_us = clock.python_time_to_micros(tolerance)
    block_us = (gap_us + 1) * _TOLERANCES_PER_BLOCK
    point_spans = (
        events.filter(all_not_null(*DUPLICATE_KEY))
        .groupBy("sid", "mb", F.col("evt_us").alias("first"))
        .agg(F.count("*").alias("row_count"))
        .withColumns({"last": F.col("first"), "distinct_times": F.lit(1)})
    )
    has_multiple_times = F.col("distinct_times") > 1
    near_boundary = (F.pmod("first", F.lit(block_us)) < gap_us) | (
        F.pmod("last", F.lit(block_us)) >= block_us - gap_us
    )
    block_id = clock.floor_div("first", block_us)
    block_window = Window.partitionBy("mb", "sid", "part").orderBy("first")
    prev_time = F.lag("first").over(block_window)
    next_time = F.lead("first").over(block_window)
    nearest_gap = F.least(F.col("first") - prev_time, next_time - F.col("first"))
    block_spans = point_spans.withColumn("part", block_id).withColumn(
        "nearest", nearest_gap
    )
    block_sessions = _merge_spans(
        block_spans.filter((F.col("nearest") <= gap_us) | near_boundary), gap_us
    )
    sessions = _merge_spans(
        block_sessions.withColumn("part", F.when(~near_boundary, F.col("first"))),
        gap_us,
    ).filter(has_multiple_times)
    return sessions.select(
        "sid",
        "mb",
        clock.to_timestamp("first").alias("first_dttm"),
        clock.to_timestamp("last").alias("last_dttm"),
        "row_count",
        "distinct_times",
    )


def compute_duplicate_impact(events: DataFrame) -> DataFrame:
    """Return each SIM's event count, volume and rank before and after deduplication."""
    record_totals = events.groupBy(*DUPLICATE_KEY).agg(*usage_aggregates())
    sim_totals = record_totals.groupBy("sid").agg(
        F.sum("event_count").alias("raw_events"),
        F.sum("total_mb").alias("raw_mb"),
        F.count("*").alias("unique_events"),
        F.sum("mb").alias("unique_mb"),
    )
    # Materialize first: a recomputed floating-point sum can differ in its last digit and land in a
    # different range partition.
    ranked = add_row_numbers(
        materialize(sim_totals), usage_ranking_order("raw_mb"), "raw_rank"
    )
    return add_row_numbers(
        ranked, usage_ranking_order("unique_mb"), "unique_rank"
    ).select(
        "sid",
        "raw_events",
        "raw_mb",
        "raw_rank",
        "unique_events",
        "unique_mb",
        "unique_rank",
    )
