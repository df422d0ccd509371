"""Ranking and window operations that avoid sorting an entire key or table in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simledger.primitives.slices import TimeSlices
from simledger.sources.scratch import materialize

# monotonically_increasing_id() is the partition ID followed by this many bits of row position.
_POSITION_BITS = 33

_TOP_K_SALTS = 1024


def select_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    *,
    latest: Sequence[str] = (),
    lowest: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the first row per key, ordered by ``latest`` descending, then ``lowest`` ascending.

    The ``latest`` columns must be numeric, and nulls always sort last. The result contains the
    keys, the ordering columns and the aggregates in ``also``. Partial aggregation reduces the
    data to one row per key and task before the shuffle.
    """
    sort_exprs = {name: -F.col(name) for name in latest} | {
        name: F.col(name) for name in lowest
    }
    sort_fields = []
    for name, expr in sort_exprs.items():
        sort_fields += [F.isnull(name).alias(f"{name}_is_null"), expr.alias(name)]
    aggregated_df = df.groupBy(*keys).agg(
        F.min(F.struct(*sort_fields)).alias("_first"), *also
    )
    first_row = F.col("_first")
    return aggregated_df.withColumns(
        {
            name: -first_row[name] if name in latest else first_row[name]
            for name in sort_exprs
        }
    ).drop("_first")


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based rank in ``rank_col``.

    Rows are first ranked per key and salt, so at most ``k`` rows per salt reach the final ranking.
    """

    def rank_and_limit(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= k
        )

    salted_df = df.withColumn("_salt", F.spark_partition_id() % _TOP_K_SALTS)
    return rank_and_limit(
        rank_and_limit(salted_df, *keys, "_salt").drop("_salt"), *keys
    )


def sort_balanced(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort like ``orderBy``, but let rows with equal sort keys span partitions to reduce skew."""
    return (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .drop("_source")
        .sortWithinPartitions(*order_by)
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in the given order.

    Rows are sorted, numbered within each partition and materialized. Each partition is then offset
    by the number of preceding rows. Only one count per partition is collected and broadcast.
    """
    indexed_df = sort_balanced(df, order_by).withColumn(
        "_slot", F.monotonically_increasing_id()
    )
    materialized_df = materialize(indexed_df).withColumn(
        "_range", F.shiftright("_slot", _POSITION_BITS)
    )
    row_counts = dict(sorted(materialized_df.groupBy("_range").count().collect()))
    offsets = list(accumulate(row_counts.values(), initial=start))[:-1]
    offsets_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_range": pa.array(row_counts, pa.int64()),
                "_first": pa.array(offsets, pa.int64()),
            }
        )
    )
    row_number = F.col("_first") + F.col("_slot") % 2**_POSITION_BITS
    return materialized_df.join(F.broadcast(offsets_df), "_range").select(
        row_number.alias(output_col), *df.columns
    )


class RunningAggregate(NamedTuple):
    """``F.max``, ``F.min`` or ``F.sum`` of a value over all preceding or all following rows."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    later: bool = False

    def over(
        self,
        partition_cols: Sequence[str],
        order_by: Sequence[str],
        value_col: str | None = None,
    ) -> Column:
        # Reverse the sort to aggregate following rows, because Spark recomputes an
        # unbounded-following frame for every row.
        direction = F.desc_nulls_first if self.later else F.asc_nulls_last
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_by))
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return self.aggregate(value_col or self.value).over(preceding_frame)

    def combine(self, a: Column, b: Column) -> Column:
        if self.aggregate is F.sum:
            return F.coalesce(a + b, a, b)
        return F.greatest(a, b) if self.aggregate is F.max else F.least(a, b)


def add_running_aggregates(
    df: DataFrame, key: str, order_by: Sequence[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add a column for each running aggregate, partitioned by ``key`` and sorted by ``order_by``.

    The sort is ascending, and an empty frame yields null. The first ordering column must be an
    integer, and neither it nor the key may be null. Long histories are aggregated per time slice,
    then combined with a running aggregate over the per-slice summaries.
    """
    slices = TimeSlices(df, [key], order_by[0])
    partition_cols = [key, "_slice"] if slices.needed else [key]
    window_exprs = {
        name: agg.over(partition_cols, order_by) for name, agg in aggs.items()
    }
    if not slices.needed:
        return df.withColumns(window_exprs)

    sliced_df = slices.of_instants(df, order_by[0])
    summary_df = sliced_df.groupBy(*partition_cols).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    cumulative_df = summary_df.withColumns(
        {name: agg.over([key], ["_slice"], name) for name, agg in aggs.items()}
    )
    combined_exprs = {
        name: agg.combine(F.col(name), window_exprs[name]) for name, agg in aggs.items()
    }
    return (
        sliced_df.join(cumulative_df, partition_cols)
        .withColumns(combined_exprs)
        .drop("_slice")
    )


def sessionize_spans(
    spans_df: DataFrame, partition_cols: Sequence[str], gap: int
) -> DataFrame:
    """Sessionize spans (``first``, ``last``) at most ``gap`` apart, adding ``burst_start``.

    Each window partition is sorted in a single task, so the caller must bound its size.
    """
    window = Window.partitionBy(*partition_cols).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.coalesce(F.col("first") - max_previous_end <= gap, F.lit(False))
    marked_df = spans_df.withColumn(
        "burst_start", F.when(~is_same_session, F.col("first"))
    )
    return marked_df.withColumn("burst_start", F.max("burst_start").over(window))
