"""Jobs that analyse profiles and the SIMs they are installed on."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from simledger.operators import subscribers
from simledger.sources.detect import open_source


def join_installation_at_time(spark: SparkSession, folder: str) -> DataFrame:
    """Join each event to the SIM that its profile was installed on at event time."""
    source = open_source(spark, folder)
    return subscribers.join_installation_at_time(source.events(), source.installs())


def sim_attribution_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find usage that one SIM reported while its profile was installed on another."""
    source = open_source(spark, folder)
    return subscribers.find_attribution_mismatches(source.events(), source.installs())


def multi_profile_sims(spark: SparkSession, folder: str) -> DataFrame:
    """List the SIMs that reported usage under more than one profile."""
    return subscribers.find_multi_profile_sims(open_source(spark, folder).events())


def concurrent_installations(spark: SparkSession, folder: str) -> DataFrame:
    """Find profiles that are active on two SIMs at the same time."""
    return subscribers.find_concurrent_installations(
        open_source(spark, folder).installs()
    )


def subscriber_snapshot(
    spark: SparkSession, folder: str, at: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of each profile's SIM and bundle."""
    source = open_source(spark, folder)
    return subscribers.build_subscriber_snapshot(source.installs(), source.plans(), at)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the profiles in each monthly installation cohort that use data in later months."""
    source = open_source(spark, folder)
    return subscribers.compute_cohort_retention(source.installs(), source.events())


def sim_profile_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group SIMs linked by shared profiles, to track a subscriber's usage across SIM swaps."""
    source = open_source(spark, folder)
    return subscribers.group_sims_by_shared_profiles(source.installs(), source.events())


def sim_swap_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each SIM back through successive swaps to the original SIM."""
    return subscribers.trace_sim_swap_lineage(open_source(spark, folder).installs())
