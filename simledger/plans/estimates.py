"""Approximate reports for cases where exact results don't justify the shuffle cost."""

from pyspark.sql import DataFrame, SparkSession

from simledger.operators import sketches
from simledger.primitives.rows import union_by_name
from simledger.sources.detect import open_source
from simledger.sources.stage import Stage
from simledger.sources.warehouse import Warehouse


def approx_active_sims(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write one compact sketch per day, then estimate daily, weekly and monthly active SIMs."""
    daily_sketches = sketches.build_daily_sim_sketches(
        open_source(spark, folder).events()
    )
    return sketches.estimate_active_sims(
        Warehouse(spark, target).publish("daily_sim_sketches", daily_sketches)
    )


def approx_mb_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of megabytes per event, by month and technology."""
    return sketches.estimate_mb_quantiles(open_source(spark, folder).events())


def approx_heavy_sims(
    spark: SparkSession, folder: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter SIMs by their share of all events, without counting every SIM."""
    return sketches.find_heavy_hitter_sims(open_source(spark, folder).events(), share)


def approx_column_profile(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Profile every raw column's null and distinct counts to identify candidate keys."""
    tables = Stage(spark, stage_dir).raw_tables()
    return union_by_name(
        sketches.profile_columns(raw_df, name) for name, raw_df in tables.items()
    )
