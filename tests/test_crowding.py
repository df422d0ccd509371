"""Tests that pricing scales linearly and keeps partitions balanced under SIM or bundle skew."""

import pytest
from pyspark.sql import functions as F

from simledger.operators import tariffs
from simledger.operators.rating import aggregate_profile_charges
from simledger.sources.stage import Stage
from tests.stages import day, make_event, make_install, make_plan, rate


@pytest.fixture(scope="module")
def no_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def one_sim(make_stage):
    """Return a factory for single-SIM stages with one plan per day and one event per profile."""
    return lambda num_profiles, num_plans: make_stage(
        usage_events=[
            make_event(day(n % num_plans) + 1000, pid=n) for n in range(num_profiles)
        ],
        profile_installation=[
            make_install(pid=n, since=0) for n in range(num_profiles)
        ],
        sim_card_plan_history=[make_plan(1, n, n + 1) for n in range(num_plans)],
        rate_card=[rate(since=0)],
    )


@pytest.mark.parametrize(
    ("profiles", "plans", "rows"),
    [(256, 20_000, 256), (20_000, 256, 20_000), (4, 20_000, 80_000)],
)
def test_hot_sim_key_does_not_skew_partitions(
    no_broadcasts, one_sim, profiles, plans, rows
):
    charges_df = aggregate_profile_charges(
        Stage(no_broadcasts, one_sim(profiles, plans)).feeds()
    )
    partition_sizes = [
        row["count"]
        for row in charges_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == rows and max(partition_sizes) <= max(rows / 3, 256)


def test_streaming_pricer_avoids_full_profile_plan_timeline(
    spark, one_sim, monkeypatch
):
    feeds = Stage(spark, one_sim(100, 100)).feeds()
    row_counts = []
    original_profile_timeline = tariffs.profile_timeline

    def profile_timeline_spy(*dfs):
        row_counts.append((timeline_df := original_profile_timeline(*dfs)).count())
        return timeline_df

    monkeypatch.setattr(tariffs, "profile_timeline", profile_timeline_spy)
    priced_df = tariffs.StreamingTariffPricer(
        feeds.installs, feeds.plans, feeds.rates
    ).account_for(feeds.events)
    assert (
        priced_df.groupBy("status").count().collect() == [("billed", 100)]
        and sum(row_counts) <= 300
    )
