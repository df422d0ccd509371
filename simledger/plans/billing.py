"""Corrected costing and downstream billing jobs. See ``operators.tariffs`` for the pricing rule."""

import calendar
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from simledger import loader
from simledger.model import PLANS, TABLES, TableSpec
from simledger.operators import billing, bundles, currency, rate_card, reconciliation
from simledger.primitives.concurrency import parallel_map
from simledger.sources.deliveries import list_files, read_conformed
from simledger.sources.detect import open_source
from simledger.sources.scratch import materialize
from simledger.sources.stage import NEXT_EVENTS, PLAN_UPDATES, Stage
from simledger.sources.warehouse import Warehouse

BILLS_TABLE = "monthly_sim_bills"


def rated_usage_strict(
    spark: SparkSession, folder: str, lowest_priority_wins: bool = True
) -> DataFrame:
    """Charge each event at most once, at the best-priority rate that was valid for it."""
    return billing.rated_usage_strict(
        open_source(spark, folder).feeds(), lowest_priority_wins
    )


def corrected_cost_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break cost down by currency and technology, with each distinct record charged once."""
    return billing.corrected_cost_breakdown(open_source(spark, folder).feeds())


def cost_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the plain and corrected costs in six cumulative steps."""
    return reconciliation.reconcile_costs(open_source(spark, folder).feeds())


def monthly_sim_bills(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Write each SIM's charges per month, bundle and currency to a table partitioned by month.

    If ``month`` (any date in the month) is given, read only that month's events and overwrite only
    its partition.
    """
    source = open_source(spark, folder)
    table = Warehouse(spark, target).table(BILLS_TABLE)
    if month is None:
        table.overwrite(billing.monthly_sim_bills(source.feeds()), ["month"])
    else:
        month_start = month.replace(day=1)
        month_end = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        feeds = replace(source.feeds(), events=source.events_on(month_start, month_end))
        table.overwrite_partitions(
            billing.monthly_sim_bills(feeds), "month", [month_start]
        )
    return table.read()


def run_billing_cycle(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    usage_delivery: str | None = None,
    plan_delivery: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Ingest a usage delivery and a plan delivery, then refresh the stored bills for all months.

    A new target is bootstrapped with the staged tables and their bills. Deliveries are Parquet
    files or directories, and default to the next staged ones. Every step is idempotent, so the job
    can be rerun after a failure without applying a delivery twice. Returns each bill before and
    after the refresh.
    """
    stage = Stage(spark, stage_dir)
    warehouse = Warehouse(spark, target)
    usage_files = {
        f.version: f
        for f in list_files(spark, usage_delivery or stage.path(NEXT_EVENTS))
    }
    plan_files = {
        f.version: f
        for f in list_files(spark, plan_delivery or stage.path(PLAN_UPDATES))
    }

    def load_if_missing(spec: TableSpec) -> None:
        if not warehouse.table(spec.name).exists():
            loader.load_table(warehouse, spec, stage.conformed(spec), load_time)

    parallel_map(spark, load_if_missing, TABLES)
    bills_table = warehouse.table(BILLS_TABLE)
    changes_table = warehouse.table("bill_changes")
    if not bills_table.exists():
        bills_table.overwrite(billing.monthly_sim_bills(warehouse.feeds()), ["month"])

    if not changes_table.exists() or bills_table.inputs() != {
        *usage_files,
        *plan_files,
    }:
        loader.append_files(warehouse, usage_files, load_time)
        loader.merge_plans(
            warehouse, read_conformed(spark, [*plan_files.values()], PLANS), load_time
        )
        refreshed_bills = materialize(billing.monthly_sim_bills(warehouse.feeds()))
        changes_table.overwrite(
            billing.compare_bills(bills_table.read(), refreshed_bills)
        )
        bills_table.overwrite(
            refreshed_bills, ["month"], inputs=[*usage_files, *plan_files]
        )
    return changes_table.read()


def cost_in_one_currency(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Convert the corrected cost to euros, using the latest FX quote as of each charge's date."""
    stage = Stage(spark, stage_dir)
    return currency.compute_cost_in_euros(
        billing.compute_charges(stage.feeds()), stage.quotes()
    )


def unbilled_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the usage that corrected costing can't bill, by month and reason."""
    return billing.unbilled_usage(open_source(spark, folder).feeds())


def ambiguous_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find events whose price isn't determined by rate priority because plans or rates tie."""
    return billing.find_ambiguous_prices(open_source(spark, folder).feeds())


def rerate_revised_card(
    spark: SparkSession, stage_dir: str, target: str | None = None
) -> DataFrame:
    """Rerate all usage with the revised rate card and write the charges that change."""
    stage = Stage(spark, stage_dir)
    adjustments = billing.rerate(stage.feeds(), stage.revised_rates())
    return Warehouse(spark, target).publish("charge_adjustments", adjustments)


def bill_adjustments(
    spark: SparkSession, stage_dir: str, target: str | None = None
) -> DataFrame:
    """Write one credit or debit note per SIM, month and currency changed by the revised rates."""
    stage = Stage(spark, stage_dir)
    adjustments = billing.compute_adjustments(stage.feeds(), stage.revised_rates())
    return Warehouse(spark, target).publish("bill_adjustments", adjustments)


def rate_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Report revenue for each rate on the rate card, including rates that are never applied."""
    return rate_card.compute_rate_utilisation(open_source(spark, folder).feeds())


def rate_card_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the dates on which SIMs are on a bundle that has no fallback rate."""
    source = open_source(spark, folder)
    return rate_card.find_rate_card_gaps(source.plans(), source.rates())


def billing_audit_sample(
    spark: SparkSession, folder: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of charges, stratified by bundle, for manual audit."""
    return billing.sample_charges_for_audit(
        open_source(spark, folder).feeds(), size, seed
    )


def cheapest_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Find the bundle that would have been cheapest for each SIM, month and currency."""
    source = open_source(spark, folder)
    return bundles.find_cheapest_bundle(source.events(), source.rates())
