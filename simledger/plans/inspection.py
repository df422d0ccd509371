"""Jobs for inspecting a delivery's raw fields and conformed values before loading it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.functions.text import format_date, thousands_label
from simledger.functions.usage import lowercase_tech, mb_or_zero, usage_aggregates
from simledger.model import EVENTS, INSTALLS, PLANS
from simledger.operators.loading import add_audit_columns
from simledger.plans.defaults import LOAD_TIME
from simledger.primitives.rows import all_not_null
from simledger.sources.conform import conform, filter_raw_between, select_fields
from simledger.sources.stage import Stage


def scan_stage(
    spark: SparkSession, stage_dir: str, feed: str = EVENTS.name
) -> DataFrame:
    """Read one staged feed exactly as it was delivered."""
    return Stage(spark, stage_dir).raw(feed)


def raw_fields(
    spark: SparkSession,
    stage_dir: str,
    feed: str = EVENTS.name,
    names: Sequence[str] = ("sid", "evt_dttm", "mb"),
) -> DataFrame:
    """Select fields from a staged feed by name, failing if any is missing."""
    return select_fields(scan_stage(spark, stage_dir, feed), list(names))


def preview_events(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Preview the usage feed cast to the fact table's types, without writing it."""
    return Stage(spark, stage_dir).events().select(*EVENTS.delivered_columns)


def preview_installations(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Preview the installation feed with the model's column names, without writing it."""
    return Stage(spark, stage_dir).installs().select(*INSTALLS.delivered_columns)


def preview_plan_history(
    spark: SparkSession, stage_dir: str, load_time: datetime | None = LOAD_TIME
) -> DataFrame:
    """Preview the plan feed with the audit columns that a load would add, without writing it."""
    return add_audit_columns(Stage(spark, stage_dir).plans(), load_time).select(
        *PLANS.columns
    )


def decode_event_times(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Return each event's raw epoch value alongside its decoded UTC timestamp."""
    return scan_stage(spark, stage_dir).select(
        F.col("evt_dttm").alias("raw_epoch"),
        clock.to_timestamp(clock.ns_to_micros("evt_dttm")).alias("evt_dttm"),
    )


def usage_delivered_between(
    spark: SparkSession,
    stage_dir: str,
    first: datetime = datetime(2024, 2, 1),
    last: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Return the events delivered between ``first`` and ``last``, inclusive."""
    delivered = filter_raw_between(scan_stage(spark, stage_dir), "ld_dttm", first, last)
    return conform(delivered, EVENTS).select(*EVENTS.delivered_columns)


def daily_deliveries(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Aggregate usage by UTC load date, oldest first."""
    delivered = Stage(spark, stage_dir).events().filter(all_not_null("ld_us"))
    totals = delivered.groupBy(clock.utc_date("ld_us").alias("load_date")).agg(
        *usage_aggregates()
    )
    return totals.orderBy("load_date")


def arrivals_by_date(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Aggregate usage by event date and load date, to track each day's late-arriving data."""
    date_cols = F.to_date("evt_dttm").alias("event_date"), F.to_date("ld_dttm").alias(
        "load_date"
    )
    return Stage(spark, stage_dir).events().groupBy(*date_cols).agg(*usage_aggregates())


def tech_spellings(spark: SparkSession, stage_dir: str) -> DataFrame:
    """List each raw ``tech`` value with the normalized lowercase form used in reports."""
    events = Stage(spark, stage_dir).events()
    return events.groupBy("tech", lowercase_tech().alias("counted_as")).agg(
        *usage_aggregates()
    )


def source_freshness(
    spark: SparkSession, stage_dir: str, load_time: datetime | None = LOAD_TIME
) -> DataFrame:
    """Return the age of each source's latest delivery as of the load time."""
    load_ts = clock.load_timestamp(load_time)
    last_delivery_us = F.max("ld_us")
    by_source = Stage(spark, stage_dir).events().groupBy("src_nm")
    return by_source.agg(
        load_ts.alias("load_time"),
        clock.to_timestamp(last_delivery_us).alias("last_delivery"),
        (clock.to_micros(load_ts) - last_delivery_us).alias("age_micros"),
    )


def source_date_ranges(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Return each source's first and last usage dates, formatted as chart date labels."""
    by_source = Stage(spark, stage_dir).events().groupBy("src_nm")
    return by_source.agg(
        format_date(clock.utc_date(F.min("evt_us"))).alias("first_label"),
        format_date(clock.utc_date(F.max("evt_us"))).alias("last_label"),
    )


def source_volumes(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Return each source's total megabytes, as a number and formatted as a chart volume label."""
    by_source = Stage(spark, stage_dir).events().groupBy("src_nm")
    total_mb = F.sum(mb_or_zero())
    return by_source.agg(
        total_mb.alias("total_mb"), thousands_label(total_mb).alias("mb_label")
    )
