"""Duplicate detection and deduplication jobs. The duplicate key is SIM, event time and volume."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from simledger.operators import duplicates
from simledger.primitives.concurrency import parallel_map
from simledger.sources.detect import open_source
from simledger.sources.warehouse import Warehouse


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """List every duplicate group, largest first."""
    return duplicates.rank_duplicate_groups(open_source(spark, folder).events())


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicate groups and the excess rows they add."""
    groups = duplicates.find_duplicate_keys(open_source(spark, folder).events())
    return duplicates.summarize_duplicates(groups)


def duplicate_excess(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rows and megabytes that each duplicate group adds beyond its first copy."""
    return duplicates.compute_duplicate_excess(open_source(spark, folder).events())


def duplicate_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate groups by size, to distinguish retries from resend loops."""
    return duplicates.count_duplicate_groups_by_size(
        open_source(spark, folder).events()
    )


def deduplicate_events(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the first-loaded copy of each record, and the removed duplicates to an audit table."""
    events = open_source(spark, folder).events()
    warehouse = Warehouse(spark, target)
    flagged_events = duplicates.flag_first_copies(events)
    filters_by_table = {
        "unique_usage_events": "kept",
        "removed_usage_copies": "not kept",
    }

    def publish(table_name: str) -> DataFrame:
        return warehouse.publish(
            table_name, flagged_events.filter(filters_by_table[table_name]).drop("kept")
        )

    return parallel_map(spark, publish, filters_by_table)[0]


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicates with conflicting values, where the copy retained can change the charge."""
    return duplicates.find_conflicting_duplicates(open_source(spark, folder).events())


def near_duplicate_events(
    spark: SparkSession, folder: str, tolerance: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Find resent records that the duplicate key misses because timestamps differ slightly."""
    return duplicates.find_near_duplicates(
        open_source(spark, folder).events(), tolerance
    )


def duplicate_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much duplicates inflate each SIM's usage and change its rank."""
    return duplicates.compute_duplicate_impact(open_source(spark, folder).events())
