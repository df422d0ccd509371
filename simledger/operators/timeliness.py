"""Load lag and outage metrics per source. Events may be heavily skewed towards one source."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.primitives.lookup import join_on
from simledger.primitives.quantiles import exact_percentiles
from simledger.primitives.rows import all_not_null

LAG_PERCENTILES = (50, 95, 99)


def load_lag_by_source(events: DataFrame, late_threshold: timedelta) -> DataFrame:
    """Count unknown-lag, early and late events per source, and compute exact lag percentiles."""
    lag = F.col("lag")
    lags = events.selectExpr("src_nm", "ld_us - evt_us as lag")
    counts = lags.groupBy("src_nm").agg(
        F.count("*").alias("event_count"),
        F.count_if(lag.isNull()).alias("unknown_events"),
        F.count_if(lag < 0).alias("early_events"),
        F.count_if(lag > clock.python_time_to_micros(late_threshold)).alias(
            "late_events"
        ),
    )
    percentiles = exact_percentiles(
        lags.filter(lag >= 0), ["src_nm"], "lag", LAG_PERCENTILES
    )
    report = join_on(counts, percentiles, ["src_nm"], "left", nulls_match=True)
    return report.withColumnsRenamed({f"p{p}": f"p{p}_micros" for p in LAG_PERCENTILES})


def find_feed_outages(events: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between a source's consecutive events.

    No such gap fits inside a time bucket of that length, so each bucket is reduced to its first and
    last event. The rows sorted per source are then bounded by the number of buckets.
    """
    gap_micros = clock.python_time_to_micros(gap_threshold)
    return (
        events.filter(all_not_null("src_nm", "evt_us"))
        .groupBy("src_nm", clock.floor_div("evt_us", gap_micros + 1))
        .agg(F.min("evt_us").alias("first"), F.max("evt_us").alias("last"))
        .withColumn(
            "previous",
            F.lag("last").over(Window.partitionBy("src_nm").orderBy("first")),
        )
        .select(
            "src_nm",
            clock.to_timestamp("previous").alias("silent_from"),
            clock.to_timestamp("first").alias("silent_until"),
            (F.col("first") - F.col("previous")).alias("silent_micros"),
        )
        .filter(F.col("silent_micros") > gap_micros)
    )
