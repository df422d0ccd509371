"""Reports on usage volumes."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.model import EVENTS
from simledger.operators import daily, usage
from simledger.plans.defaults import FINAL_MONTH, PERIOD_START, PERIOD_END
from simledger.primitives.rows import union_by_name
from simledger.sources.detect import open_source
from simledger.sources.stage import Stage
from simledger.sources.warehouse import Warehouse


def top_sim(spark: SparkSession, folder: str) -> DataFrame:
    """Find the SIM with the highest total usage, breaking ties by ID in lexicographic order."""
    return usage.top_sims(open_source(spark, folder).events())


def top_sims(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """List the top ``k`` SIMs by total usage, in descending order."""
    return usage.top_sims(open_source(spark, folder).events(), k)


def usage_by_sim(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total usage per SIM."""
    return usage.usage_by_sim(open_source(spark, folder).events())


def sim_league_table(spark: SparkSession, folder: str) -> DataFrame:
    """List all SIMs by total usage, in descending order."""
    return usage_by_sim(spark, folder).orderBy(*usage.usage_ranking_order())


def count_tech_events(spark: SparkSession, folder: str, tech: str = "3g") -> DataFrame:
    """Count the events for a network technology, matched case-insensitively."""
    return usage.count_tech_events(open_source(spark, folder).events(), tech)


def usage_on_tech(spark: SparkSession, folder: str, tech: str = "3g") -> DataFrame:
    """Return the typed events for a network technology."""
    events = usage.filter_tech(open_source(spark, folder).events(), tech)
    return events.select(*EVENTS.delivered_columns)


def usage_between(
    spark: SparkSession,
    folder: str,
    first: datetime = datetime(2024, 2, 1),
    last: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Return the typed events between ``first`` and ``last``, inclusive."""
    return (
        open_source(spark, folder)
        .events_between(first, last)
        .select(*EVENTS.delivered_columns)
    )


def usage_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise usage by month, technology and cc1, with every subtotal."""
    return usage.build_usage_cube(open_source(spark, folder).events())


def top_sims_by_month(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """List the top ``k`` SIMs by usage per month and technology, with their share of the volume."""
    return usage.top_sims_by_month(open_source(spark, folder).events(), k)


def usage_sessions(
    spark: SparkSession, folder: str, silence: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each SIM's events, splitting on inactivity gaps longer than ``silence``."""
    return usage.usage_sessions(open_source(spark, folder).events(), silence)


def legacy_tech_sims(spark: SparkSession, folder: str) -> DataFrame:
    """List the SIMs that would lose service if the 2G and 3G networks were shut down."""
    return usage.find_legacy_tech_sims(open_source(spark, folder).events())


def daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total usage for each UTC date with events, in ascending date order."""
    return daily.daily_usage(open_source(spark, folder).events())


def daily_usage_series(
    spark: SparkSession, stage_dir: str, target: str | None = None
) -> DataFrame:
    """Publish daily usage chart points and labels from staged data; return them in date order."""
    series = daily.daily_usage_series(Stage(spark, stage_dir).events())
    return (
        Warehouse(spark, target)
        .publish("daily_usage_series", series)
        .orderBy("event_date")
    )


def daily_usage_trend(
    spark: SparkSession,
    folder: str,
    first: date = PERIOD_START,
    last: date = PERIOD_END,
) -> DataFrame:
    """Compute usage, weekly average, 7-day lag and month-to-date total per date in a period."""
    events = open_source(spark, folder).events_on(first - daily.TREND_LOOKBACK, last)
    return daily.daily_usage_trend(events, first, last)


def rolling_sim_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each SIM's usage per active date and over rolling 7-day and 30-day windows."""
    return daily.rolling_sim_usage(open_source(spark, folder).events())


def usage_spikes(
    spark: SparkSession,
    folder: str,
    lookback_days: int = 28,
    min_history_days: int = 7,
    factor: float = 10.0,
) -> DataFrame:
    """Flag dates on which a SIM's usage far exceeds its baseline for active days."""
    events = open_source(spark, folder).events()
    return daily.detect_usage_spikes(events, lookback_days, min_history_days, factor)


def _loaded_before(cutoff_us: int) -> Column:
    return (F.col("ld_us") < cutoff_us).eqNullSafe(True)


def refresh_daily_usage(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: date = FINAL_MONTH,
) -> DataFrame:
    """Incrementally refresh the stored daily totals, upserting only dates with new events.

    The first run aggregates events loaded before ``cutoff`` and applies the rest as one increment.
    Later runs read only new files, or do a full refresh if a processed file was deleted or
    modified. ``action`` indicates whether the latest increment inserted a date, updated it or left
    it unchanged.
    """
    source = open_source(spark, folder)
    table = Warehouse(spark, target).table("daily_usage")
    parts = source.event_parts()
    if not table.exists() or not table.inputs() <= parts.keys():
        initial_events = source.events_in([*parts.values()]).filter(
            _loaded_before(clock.python_time_to_micros(cutoff))
        )
        totals = daily.merge_daily_totals(
            daily.daily_totals(initial_events.limit(0)), initial_events
        )
        initial_totals = totals.withColumn("increment", F.lit(0))
        table.overwrite(
            initial_totals,
            inputs=[*parts],
            increment=0,
            counted_until=clock.python_time_to_micros(cutoff),
        )

    state = table.properties()
    processed_inputs = table.inputs()
    new_inputs = sorted(parts.keys() - processed_inputs)
    increment = state["increment"]
    pending = (
        [source.events_in([parts[name] for name in new_inputs])] if new_inputs else []
    )
    if state["counted_until"] is not None:
        partially_processed = source.events_in(
            [parts[name] for name in processed_inputs]
        )
        pending.append(
            partially_processed.filter(~_loaded_before(state["counted_until"]))
        )
    if pending:
        increment += 1
        changed_totals = daily.merge_daily_totals(table.read(), union_by_name(pending))
        updates = changed_totals.withColumn("increment", F.lit(increment))
        table.upsert(
            updates,
            ["event_date"],
            inputs=new_inputs,
            increment=increment,
            counted_until=None,
        )

    is_unchanged = F.col("increment") != increment
    return table.read().select(
        "event_date",
        F.when(is_unchanged, F.col("total_mb"))
        .otherwise(F.col("previous_mb"))
        .alias("previous_mb"),
        "total_mb",
        "event_count",
        F.when(is_unchanged, "unchanged")
        .when(F.isnull("previous_mb"), "inserted")
        .otherwise("updated")
        .alias("action"),
    )
