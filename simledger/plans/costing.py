"""Jobs for each step of plain costing, plus audits for uncosted and double-counted events.

Plain costing charges an event for every installation, plan and rate that it joins to. See
``operators.rating`` for the rule and ``plans.billing`` for the corrected figures.
"""

from pyspark.sql import DataFrame, SparkSession

from simledger.operators import rating
from simledger.operators.rating import EVENT_COLUMNS
from simledger.sources.base import Source
from simledger.sources.detect import open_source


def _events_with_plans(source: Source) -> DataFrame:
    return rating.join_plan_at_time(source.events(), source.installs(), source.plans())


def join_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Join each event to every SIM that its profile was ever installed on."""
    source = open_source(spark, folder)
    return rating.join_profile(source.events(), source.installs()).select(
        *EVENT_COLUMNS, "sim"
    )


def join_plan_at_time(spark: SparkSession, folder: str) -> DataFrame:
    """Join each event to every plan of its profile's SIMs valid at event time, bounds inclusive."""
    return _events_with_plans(open_source(spark, folder)).select(
        *EVENT_COLUMNS, "sim", "bundle_id"
    )


def join_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Join each plan version to every rate of its bundle, listing the prices a SIM could pay."""
    source = open_source(spark, folder)
    return rating.join_rate(source.plans(), source.rates()).select(
        "asset_id", "bundle_id", "eff_dttm", "x_dttm", "rt_amt", "curr_cd"
    )


def join_rate_at_date(spark: SparkSession, folder: str) -> DataFrame:
    """Apply plain costing using only the rates that were valid on the event date."""
    source = open_source(spark, folder)
    return rating.join_rate_at_date(_events_with_plans(source), source.rates()).select(
        *EVENT_COLUMNS, "bundle_id", "rate_from", "rate_to", "rt_amt", "curr_cd", "cost"
    )


def rated_usage(spark: SparkSession, folder: str) -> DataFrame:
    """List the rated line items that make up the total cost, zero or more per event."""
    return rating.rate_usage(open_source(spark, folder).feeds())


def total_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the plain cost of all usage across currencies."""
    return rating.total_cost(
        rating.cost_by_currency(open_source(spark, folder).feeds())
    )


def cost_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break the plain cost down by currency and network technology, highest cost first."""
    return rating.compute_cost_breakdown(open_source(spark, folder).feeds())


def uncosted_events(spark: SparkSession, folder: str) -> DataFrame:
    """List the events excluded from the total cost, with the reason for each."""
    return rating.find_uncosted_events(open_source(spark, folder).feeds())


def double_counted_events(spark: SparkSession, folder: str) -> DataFrame:
    """List the events counted more than once in the total cost."""
    return rating.find_double_counted_events(open_source(spark, folder).feeds())
