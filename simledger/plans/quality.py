"""Data quality checks on all raw rows of the staged feeds, including rows a load would reject."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from simledger.model import EVENTS, INSTALLS, PLANS, RATES
from simledger.operators import quality, timeliness
from simledger.primitives.rows import union_by_name
from simledger.sources.detect import open_source
from simledger.sources.stage import Stage
from simledger.sources.warehouse import Warehouse

# Events are excluded because their only key and required column is generated at load time.
_DIMENSIONS = (RATES, PLANS, INSTALLS)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate values of the declared primary keys."""
    source = open_source(spark, folder)
    return union_by_name(
        quality.find_primary_key_violations(source.conformed(s), s) for s in _DIMENSIONS
    )


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count null keys and orphaned child rows for each declared foreign key."""
    return quality.count_foreign_key_violations(open_source(spark, folder).feeds())


def not_null_violations(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Count rows with a null in a required column."""
    stage = Stage(spark, stage_dir)
    return union_by_name(
        quality.count_not_null_violations(stage.conformed(s), s) for s in _DIMENSIONS
    )


def epoch_unit_profile(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Profile the raw timestamp columns to check that they all hold epoch nanoseconds."""
    tables = Stage(spark, stage_dir).raw_tables()
    return union_by_name(
        quality.profile_epoch_units(raw, name) for name, raw in tables.items()
    )


def repair_event_times(
    spark: SparkSession, stage_dir: str, max_delay: timedelta = timedelta(days=60)
) -> DataFrame:
    """Suggest corrected timestamps for events that parse as 1970 due to a coarser epoch unit."""
    return quality.repair_event_times(
        Stage(spark, stage_dir).raw(EVENTS.name), max_delay
    )


def id_format_mismatches(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Count IDs in the reseller feed that fail to join only because of their formatting."""
    stage = Stage(spark, stage_dir)
    return quality.count_id_format_mismatches(
        stage.text_events(), stage.installs(), stage.plans()
    )


def data_quality_report(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Check the four feeds against the data model, and publish the report even if checks fail."""
    report = quality.build_data_quality_report(open_source(spark, folder).feeds())
    return Warehouse(spark, target).publish("data_quality_report", report)


def load_lag_by_source(
    spark: SparkSession, folder: str, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Measure load lag per source, to determine when a day's data is complete."""
    return timeliness.load_lag_by_source(
        open_source(spark, folder).events(), late_after
    )


def feed_outages(
    spark: SparkSession, folder: str, longer_than: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Find periods in which a source recorded no usage."""
    return timeliness.find_feed_outages(
        open_source(spark, folder).events(), longer_than
    )
