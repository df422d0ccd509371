"""Jobs that audit, maintain and report on the plan history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from simledger import loader
from simledger.model import PLANS
from simledger.operators import plan_history, plan_updates
from simledger.plans.defaults import LOAD_TIME, PERIOD_START, PERIOD_END
from simledger.primitives.lookup import lookup_join
from simledger.primitives.rows import union_by_name
from simledger.sources.conform import with_micros_columns
from simledger.sources.detect import open_source
from simledger.sources.scratch import materialize
from simledger.sources.stage import Stage
from simledger.sources.warehouse import Warehouse


def plan_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find plan versions that overlap or touch an earlier one, which double-counts usage."""
    return plan_history.find_plan_overlaps(open_source(spark, folder).plans())


def plan_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps between a SIM's plans, during which its usage can't be charged."""
    return plan_history.find_plan_gaps(open_source(spark, folder).plans())


def repair_plan_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a timeline in which each SIM has at most one bundle at any point in time."""
    timeline = plan_history.repair_plan_history(open_source(spark, folder).plans())
    return Warehouse(spark, target).publish("plan_timeline", timeline)


def plan_migrations(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize SIM migrations between bundles and the time spent on the previous bundle."""
    return plan_history.summarize_plan_migrations(open_source(spark, folder).plans())


def daily_sims_by_bundle(
    spark: SparkSession,
    folder: str,
    first: date = PERIOD_START,
    last: date = PERIOD_END,
) -> DataFrame:
    """Count SIMs per bundle and day, along with how many joined and left."""
    return plan_history.count_daily_sims_by_bundle(
        open_source(spark, folder).plans(), first, last
    )


def _load_history_if_missing(
    stage: Stage, warehouse: Warehouse, load_time: datetime | None
) -> None:
    if not warehouse.table(PLANS.name).exists():
        loader.load_table(warehouse, PLANS, stage.plans(), load_time)


def merge_plan_updates(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    load_time: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Upsert a delivery of plan rows into the stored history, keeping the latest row per version.

    Returns the merged table, with the ``action`` that this delivery applied to each version.
    """
    stage = Stage(spark, stage_dir)
    warehouse = Warehouse(spark, target)
    _load_history_if_missing(stage, warehouse, load_time)
    return loader.merge_plans(warehouse, stage.plan_updates(), load_time).drop(
        "crtd_dttm"
    )


def guard_plan_overlaps(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    load_time: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Merge a delivery per SIM, quarantining all of a SIM's updates if any would cause an overlap.

    Only the stored rows of accepted SIMs change. Returns the validation result for each SIM in the
    delivery.
    """
    stage = Stage(spark, stage_dir)
    warehouse = Warehouse(spark, target)
    _load_history_if_missing(stage, warehouse, load_time)
    history = warehouse.plans()
    updates = loader.validate_plan_updates(warehouse, stage.plan_updates(), load_time)

    def filter_by_sims(df: DataFrame, sims: DataFrame, how: str = "semi") -> DataFrame:
        return lookup_join(df, sims.select("asset_id"), ["asset_id"], how)

    affected_history = filter_by_sims(history, updates.select("asset_id").distinct())
    merged = materialize(plan_updates.merge_versions(affected_history, updates))
    validation_results = plan_updates.validate_merge(with_micros_columns(merged))
    published_results = warehouse.publish("plan_update_verdicts", validation_results)
    accepted_sims = published_results.filter("accepted")
    rejected_updates = filter_by_sims(updates, accepted_sims, "anti").select(
        *PLANS.delivered_columns
    )
    warehouse.publish("plan_update_quarantine", rejected_updates)
    accepted_history = filter_by_sims(
        union_by_name([merged, history.filter("eff_us is null")]), accepted_sims
    )
    updated_history = union_by_name(
        [filter_by_sims(history, accepted_sims, "anti"), accepted_history]
    )
    loader.replace_rows(warehouse.table(PLANS.name), PLANS, updated_history)
    return published_results
