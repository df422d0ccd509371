"""Approximate aggregations using fixed-size sketches, merged before the shuffle to avoid skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.functions.usage import lowercase_tech
from simledger.primitives.rows import all_not_null

# HyperLogLog (HLL) sketches use 2^14 registers (8 KB), for a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
MB_PERCENTILES = (50, 90, 99)


def build_daily_sim_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and an HLL sketch of distinct SIMs (``sims``) for each date."""
    return (
        events.filter(all_not_null("sid", "evt_us"))
        .groupBy(clock.utc_date("evt_us").alias("event_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg(F.xxhash64("sid"), SKETCH_BITS).alias("sims"),
        )
    )


def estimate_active_sims(sketches: DataFrame) -> DataFrame:
    """Estimate active SIMs per day, week and month by merging the daily sketches."""
    period_starts = {
        "day": F.col("event_date"),
        "week": F.trunc("event_date", "week"),
        "month": F.trunc("event_date", "month"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(["event_count", "sims"], list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sims")).alias("active_sims"),
        )
    )


def estimate_mb_quantiles(events: DataFrame) -> DataFrame:
    """Estimate ``mb`` quantiles per month and technology, with the exact count, min and max."""
    probabilities = [percent / 100 for percent in MB_PERCENTILES]
    quantiles = [
        F.col("quantiles")[i].alias(f"p{p}_mb") for i, p in enumerate(MB_PERCENTILES)
    ]
    return (
        events.filter(all_not_null("mb") & ~F.isnan("mb"))
        .groupBy(
            clock.utc_month("evt_us").alias("month"), lowercase_tech().alias("tech")
        )
        .agg(
            F.count("*").alias("event_count"),
            F.min("mb").alias("min_mb"),
            F.percentile_approx("mb", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max("mb").alias("max_mb"),
        )
        .select("month", "tech", "event_count", "min_mb", *quantiles, "max_mb")
    )


def find_heavy_hitter_sims(events: DataFrame, share: float) -> DataFrame:
    """Find SIMs that account for at least ``share`` of all events with a non-null ``sid``.

    A frequent-items pass with ``2 / share`` counters finds the candidates. A second pass counts
    only those candidates to remove false positives. Spark allows at most 10,000 counters, so
    ``share`` must be between 0.0002 and 1.
    """
    if not 0.0002 <= share <= 1:
        raise ValueError(f"share must be from 0.0002 to 1, not {share}")
    sim_ids = events.filter(all_not_null("sid")).select("sid")
    total_events = sim_ids.count()
    candidates = sim_ids.freqItems(["sid"], share / 2).first()[0]
    return (
        sim_ids.filter(F.col("sid").isin(candidates))
        .groupBy("sid")
        .agg(F.count("*").alias("estimated_events"))
        .filter(F.col("estimated_events") / total_events >= share)
        .withColumn("total_events", F.lit(total_events).cast("long"))
    )


def profile_columns(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Return the row count, null count and approximate distinct count for each column of a feed."""

    def build_column_stats(name: str):
        # Hash values first because the HLL sketch does not support floats and skips empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), SKETCH_BITS
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_rows"),
            F.hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    return raw_df.agg(
        F.array(*map(build_column_stats, raw_df.columns)).alias("columns")
    ).select(F.inline("columns"))
