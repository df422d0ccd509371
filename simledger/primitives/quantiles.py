"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simledger.functions.clock import floor_div
from simledger.primitives.lookup import lookup_join
from simledger.primitives.ordering import RunningAggregate, add_running_aggregates
from simledger.sources.scratch import materialize

# Number of most significant bits that determine a value's histogram bucket.
_BUCKET_BITS = 9


def _bucket(value: Column) -> Column:
    """Clear all but the ``_BUCKET_BITS`` most significant bits of a non-negative integer."""
    # Rounding makes floor(log2) one too high for values just below a large power of two.
    log2_estimate = F.floor(F.log2(value)).cast("int")
    bit_length = log2_estimate + F.call_function(
        "shiftright", value, log2_estimate
    ).cast("int")
    shift = F.greatest(bit_length - _BUCKET_BITS, F.lit(0))
    return F.call_function(
        "shiftleft", F.call_function("shiftright", value, shift), shift
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles per key, in columns such as ``p95``.

    Values must be non-negative integers. The first pass builds a histogram of at most 2^14 buckets
    per key to find the bucket containing each target rank. The second ranks only those buckets.
    """
    bucketed_df = df.select(*keys, value_col, _bucket(F.col(value_col)).alias("bucket"))
    window = Window.partitionBy(*keys)
    target_buckets_df = materialize(
        bucketed_df.groupBy(*keys, "bucket")
        .count()
        .withColumn("total", F.sum("count").over(window))
        .withColumn(
            "below", F.sum("count").over(window.orderBy("bucket")) - F.col("count")
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn(
            "position", floor_div(F.expr("total * percent + 99"), 100) - F.col("below")
        )
        .filter("position between 1 and count")
        .select(
            *keys,
            "bucket",
            "percent",
            "position",
            F.monotonically_increasing_id().alias("search"),
        )
    )
    candidates_df = materialize(
        lookup_join(bucketed_df, target_buckets_df, [*keys, "bucket"], nulls_match=True)
        .groupBy(*keys, "search", "percent", "position", value_col)
        .count()
    )
    ranked_df = add_running_aggregates(
        candidates_df, "search", [value_col], below=RunningAggregate(F.sum, "count")
    )
    return (
        ranked_df.filter("position - coalesce(below, 0) between 1 and count")
        .groupBy(*keys)
        .agg(
            *(
                F.max(F.when(F.col("percent") == p, F.col(value_col))).alias(f"p{p}")
                for p in percentiles
            )
        )
    )
