"""Tests for physical plan properties that determine whether a job scales."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from simledger.plans import (
    billing,
    costing,
    duplicates,
    history,
    loading,
    quality,
    subscribers,
    usage,
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def verbose(spark):
    """Return a session whose plans show filters and columns without truncation."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def collect_job_plans(job, spark, stage) -> str:
    """Run a job and return the physical plans of its Parquet writes and its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan):
        plans.append(get_physical_plan(job(spark, stage)))
    return "\n".join(plans)


def find_event_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "usage_events" in line
    ]


def test_time_range_filter_is_pushed_down_to_parquet_scan(verbose, tangled_stage):
    (scan,) = find_event_scans(
        get_physical_plan(usage.usage_between(verbose, tangled_stage))
    )
    assert (
        "GreaterThanOrEqual(evt_dttm," in scan and "LessThanOrEqual(evt_dttm," in scan
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (usage.count_tech_events, "tech"),
        (usage.top_sim, "sid mb"),
        (costing.total_cost, "pid evt_dttm mb"),
        (costing.uncosted_events, "sid pid evt_dttm mb"),
        (billing.rerate_revised_card, "sid pid evt_dttm mb cc1 cc2 tech ld_dttm"),
    ],
)
def test_events_are_scanned_once_with_column_pruning(
    verbose, tangled_stage, job, columns
):
    (scan,) = find_event_scans(collect_job_plans(job, verbose, tangled_stage))
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == columns.split()


@pytest.mark.parametrize(
    "job",
    [
        costing.rated_usage,
        costing.uncosted_events,
        costing.double_counted_events,
        billing.rated_usage_strict,
    ],
)
def test_events_are_not_shuffled_when_dimensions_are_small(spark, tangled_stage, job):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        job(spark, tangled_stage)
    )


def test_rating_shuffles_events_once_when_only_rates_are_broadcast(
    verbose, sample_stage
):
    verbose.conf.set("spark.sql.autoBroadcastJoinThreshold", "12KB")
    plan = get_physical_plan(billing.rated_usage_strict(verbose, sample_stage))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)#", plan)
    assert shuffle_keys == [("pid", "_salt"), ("_right_pid", "_right__salt")]
    assert "apn_nm" not in plan


def test_loading_events_does_not_shuffle(spark, tangled_stage):
    assert "Exchange" not in collect_job_plans(
        loading.load_usage_events, spark, tangled_stage
    )


def test_deliveries_are_neither_sorted_nor_grouped_by_id(verbose, tangled_stage):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def capture_writer_limit(writer, path):
        if "inbox" in path:
            writer_limits.append(int(verbose.conf.get(conf_key)))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_writer_limit):
        plan = get_physical_plan(
            loading.append_usage_deliveries(verbose, tangled_stage)
        )
    assert not re.search(r"keys=\[[^]]*event_id", plan)
    # Spark sorts a task's rows unless the concurrent writer limit exceeds the number of deliveries.
    assert min(writer_limits) > 3 and verbose.conf.get(conf_key) == "0"


@pytest.mark.parametrize(
    "job",
    [
        billing.billing_audit_sample,
        billing.cheapest_bundle,
        duplicates.near_duplicate_events,
        history.daily_sims_by_bundle,
        history.repair_plan_history,
        quality.load_lag_by_source,
        subscribers.concurrent_installations,
        usage.daily_usage_trend,
    ],
)
def test_large_tables_stay_distributed_and_broadcast_only_hot_keys(
    scaled_out, tangled_stage, job
):
    plans = collect_job_plans(job, scaled_out, tangled_stage)
    assert not re.findall("NestedLoop|Cartesian|SinglePartition|EvalPython", plans)
    assert all(
        "AS _salts" in child
        for child in re.findall(r"BroadcastExchange .*\n(.*)", plans)
    )
