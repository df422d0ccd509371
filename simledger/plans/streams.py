"""Streaming jobs that run over the staged feeds until all available data is processed.

Checkpoints are stored under ``target``, so rerunning a job resumes it. To process a landing folder
continuously, use ``streaming.feeds.read_folder_stream`` with the same writers and your own trigger.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.functions.usage import usage_aggregates
from simledger.model import EVENTS, INSTALLS, PLANS
from simledger.operators.tariffs import StreamingTariffPricer
from simledger.sources.stage import PLAN_UPDATES, Stage
from simledger.sources.warehouse import Warehouse
from simledger.streaming import events, totals
from simledger.streaming.feeds import replay_feed
from simledger.streaming.running import run_until_caught_up

BATCHES = 3

# Enough partitions for state that grows with the time range rather than with data volume.
CALENDAR_PARTITIONS = 4
ROWS_PER_STATE_PARTITION = 1_000_000


def _state_partition_count(df: DataFrame) -> int:
    """Return a state partition count that scales with the feed size, with at least one per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, df.count() // ROWS_PER_STATE_PARTITION)


def stream_load_usage(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream usage files into the typed fact table with exactly-once semantics."""
    stage = Stage(spark, stage_dir)
    warehouse = Warehouse(spark, target)
    usage = replay_feed(stage, warehouse, EVENTS, batches)
    run_until_caught_up(spark, events.load_usage(usage, warehouse))
    return warehouse.table(EVENTS.name).read()


def stream_daily_usage(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Update the daily usage series as records arrive, with no cutoff for late data."""
    stage = Stage(spark, stage_dir)
    warehouse = Warehouse(spark, target)
    usage = replay_feed(stage, warehouse, EVENTS, batches)
    run_until_caught_up(
        spark, totals.daily_usage(usage, warehouse), CALENDAR_PARTITIONS
    )
    return warehouse.table(totals.DAILY_USAGE_TABLE).read()


def stream_deduplicate_events(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Deduplicate the usage stream, even when duplicates arrive weeks later."""
    stage = Stage(spark, stage_dir)
    warehouse = Warehouse(spark, target)
    usage = replay_feed(stage, warehouse, EVENTS, batches)
    run_until_caught_up(
        spark,
        events.deduplicate(usage, warehouse),
        _state_partition_count(stage.events()),
    )
    return (
        warehouse.table(events.FIRST_COPIES_TABLE)
        .read()
        .select(*EVENTS.delivered_columns)
    )


def stream_rated_cost(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Price usage as it arrives, and maintain revenue totals per date, bundle and currency."""
    stage = Stage(spark, stage_dir)
    warehouse = Warehouse(spark, target)
    pricer = StreamingTariffPricer(stage.installs(), stage.plans(), stage.rates())
    usage = replay_feed(stage, warehouse, EVENTS, batches)
    run_until_caught_up(spark, totals.revenue(usage, pricer, warehouse))
    return warehouse.table(totals.REVENUE_TABLE).read()


def stream_match_profiles(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Buffer events until their profile arrives, and summarise released and pending usage."""
    stage = Stage(spark, stage_dir)
    warehouse = Warehouse(spark, target)
    usage, installs = (
        replay_feed(stage, warehouse, spec, batches) for spec in (EVENTS, INSTALLS)
    )
    run_until_caught_up(spark, events.match_profiles(usage, installs, warehouse))
    released = (
        warehouse.table(events.RELEASED_USAGE_TABLE)
        .read()
        .withColumn("status", F.lit("released"))
    )
    pending = events.get_pending_events(warehouse).withColumn(
        "status", F.lit("waiting")
    )
    return (
        released.unionByName(pending).groupBy("pid", "status").agg(*usage_aggregates())
    )


def stream_tech_windows(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
    length: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Aggregate traffic per network technology over a sliding window."""
    stage = Stage(spark, stage_dir)
    warehouse = Warehouse(spark, target)
    usage = replay_feed(stage, warehouse, EVENTS, batches)
    run_until_caught_up(
        spark, totals.tech_windows(usage, warehouse, length, slide), CALENDAR_PARTITIONS
    )
    return warehouse.table(totals.TECH_WINDOWS_TABLE).read()


def stream_usage_alerts(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
    thresholds_mb: Sequence[int] = (1024, 10240, 102400),
) -> DataFrame:
    """Emit one alert for each threshold that a SIM's deduplicated monthly usage reaches."""
    stage = Stage(spark, stage_dir)
    warehouse = Warehouse(spark, target)
    usage = replay_feed(stage, warehouse, EVENTS, batches)
    alerts = totals.usage_alerts(usage, warehouse, thresholds_mb)
    run_until_caught_up(spark, alerts, _state_partition_count(stage.events()))
    return warehouse.table(totals.ALERTS_TABLE).read()


def stream_current_plan(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the latest plan version for each SIM from the plan history and its updates."""
    stage = Stage(spark, stage_dir)
    warehouse = Warehouse(spark, target)
    history = replay_feed(stage, warehouse, PLANS, batches)
    updates = replay_feed(stage, warehouse, PLANS, batches, PLAN_UPDATES)
    current_plans = totals.current_plans(history.unionByName(updates), warehouse)
    run_until_caught_up(spark, current_plans, _state_partition_count(stage.plans()))
    return warehouse.table(totals.CURRENT_PLANS_TABLE).read()
