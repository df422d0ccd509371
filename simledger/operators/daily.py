"""Usage metrics by UTC day.

Events are aggregated by day first, so the number of days bounds the size of every window.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.functions.text import format_date, thousands_label
from simledger.functions.usage import mb_or_zero
from simledger.operators.duplicates import DUPLICATE_KEY
from simledger.primitives.rows import all_not_null

# The longest lookback of any trend metric is to the first day of a 31-day month.
TREND_LOOKBACK = timedelta(days=30)


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per ``event_date`` from ``start_date`` to ``end_date``, inclusive."""
    day_offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return day_offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("event_date")
    )


def daily_totals(events: DataFrame) -> DataFrame:
    """Return the event count and megabytes for each date with events. Supports streaming input."""
    return (
        events.filter(all_not_null("evt_us"))
        .groupBy(clock.utc_date("evt_us").alias("event_date"))
        .agg(F.count("*").alias("event_count"), F.sum(mb_or_zero()).alias("total_mb"))
    )


def daily_usage(events: DataFrame) -> DataFrame:
    """Return total megabytes per date, oldest first."""
    return daily_totals(events).drop("event_count").orderBy("event_date")


def daily_usage_series(events: DataFrame) -> DataFrame:
    """Return daily usage with formatted axis labels for charting."""
    return daily_usage(events).withColumns(
        {
            "date_label": format_date(F.col("event_date")),
            "mb_label": thousands_label(F.col("total_mb")),
        }
    )


def merge_daily_totals(stored_totals: DataFrame, events: DataFrame) -> DataFrame:
    """Return updated totals for only the dates in ``events``, with the stored ``previous_mb``."""
    previous_totals = stored_totals.selectExpr(
        "event_date", "total_mb as previous_mb", "event_count as counted"
    )
    return (
        daily_totals(events)
        .join(previous_totals, "event_date", "left")
        .selectExpr(
            "event_date",
            "previous_mb",
            "total_mb + coalesce(previous_mb, 0) as total_mb",
            "event_count + coalesce(counted, 0) as event_count",
        )
    )


def daily_usage_trend(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the total, 7-day average, week-ago and month-to-date usage for every date in a range.

    Each daily total is exploded to the dates whose lookback includes it. Dates without events are
    zero-filled.
    """
    date_spine = build_date_spine(events.sparkSession, start_date, end_date)
    zero_totals = date_spine.selectExpr("event_date as used_on", "0d as mb")
    totals = daily_totals(events).selectExpr("event_date as used_on", "total_mb as mb")
    return (
        totals.unionByName(zero_totals)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(TREND_LOOKBACK.days))))
        .withColumn("event_date", F.date_add("used_on", "age"))
        .filter(F.col("event_date").between(start_date, end_date))
        .groupBy("event_date")
        .agg(
            F.expr("sum(if(age = 0, mb, 0)) as total_mb"),
            F.expr("sum(if(age < 7, mb, 0)) / 7 as avg_7d_mb"),
            F.expr("sum(if(age = 7, mb, 0)) as week_ago_mb"),
            F.expr("sum(if(age < dayofmonth(event_date), mb, 0)) as month_to_date_mb"),
        )
        .orderBy("event_date")
    )


def _aggregate_daily_sim_usage(events: DataFrame) -> DataFrame:
    return (
        events.filter(all_not_null("sid", "evt_us"))
        .groupBy("sid", clock.to_epoch_day("evt_us").alias("day"))
        .agg(F.coalesce(F.sum("mb"), F.lit(0.0)).alias("day_mb"))
    )


def rolling_sim_usage(events: DataFrame) -> DataFrame:
    """Return daily, 7-day and 30-day megabytes and preceding idle days per SIM and active date."""
    sim_window = Window.partitionBy("sid").orderBy("day")
    return _aggregate_daily_sim_usage(events).select(
        "sid",
        F.date_from_unix_date("day").alias("event_date"),
        "day_mb",
        F.sum("day_mb").over(sim_window.rangeBetween(-6, 0)).alias("mb_7d"),
        F.sum("day_mb").over(sim_window.rangeBetween(-29, 0)).alias("mb_30d"),
        (F.col("day") - F.lag("day").over(sim_window) - 1).alias("idle_days"),
    )


def detect_usage_spikes(
    events: DataFrame, lookback_days: int, min_history_days: int, factor: float
) -> DataFrame:
    """Find dates when a SIM's usage exceeds ``factor`` times the median of its recent active dates.

    Events are deduplicated, and only positive volumes are included.
    """
    deduplicated = events.filter(F.col("mb") > 0).select(*DUPLICATE_KEY).distinct()
    lookback_window = (
        Window.partitionBy("sid").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    return (
        _aggregate_daily_sim_usage(deduplicated)
        .withColumn(
            "history", F.sort_array(F.collect_list("day_mb").over(lookback_window))
        )
        .withColumn("n", F.size("history"))
        .selectExpr(
            "sid",
            "date_from_unix_date(day) as event_date",
            "day_mb",
            "(get(history, int((n - 1) / 2)) + get(history, int(n / 2))) / 2 as median_mb",
            "bigint(n) as history_days",
        )
        .filter(F.col("history_days") >= min_history_days)
        .filter(F.col("day_mb") > factor * F.col("median_mb"))
    )
