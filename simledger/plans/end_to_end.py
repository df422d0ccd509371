"""End-to-end batch pipeline, from staged feeds to published reports."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.model import Feeds
from simledger.operators import daily, duplicates, rating, usage
from simledger.plans.defaults import LOAD_TIME
from simledger.plans.loading import load_all_tables
from simledger.primitives.concurrency import parallel_map
from simledger.primitives.rows import combine_single_rows
from simledger.sources.stage import Stage
from simledger.sources.warehouse import Warehouse


def _publish_top_sim(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    top_sim = warehouse.publish("top_sim", usage.top_sims(feeds.events))
    return top_sim.selectExpr("sid as top_sid", "total_mb as top_mb")


def _publish_3g_event_count(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    return warehouse.publish(
        "count_3g_events", usage.count_tech_events(feeds.events, "3g")
    )


def _publish_duplicate_summary(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    groups = warehouse.publish(
        "duplicate_groups", duplicates.rank_duplicate_groups(feeds.events)
    )
    return warehouse.publish(
        "duplicate_summary", duplicates.summarize_duplicates(groups)
    )


def _publish_total_cost(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    breakdown = warehouse.publish(
        "cost_breakdown", rating.compute_cost_breakdown(feeds)
    )
    return warehouse.publish("total_cost", rating.total_cost(breakdown))


def _publish_daily_usage(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    series = warehouse.publish(
        "daily_usage_series", daily.daily_usage_series(feeds.events)
    )
    return series.agg(F.count("*").alias("usage_days"))


# Each step publishes its reports and returns a summary, derived from the detailed report if any.
_REPORT_STEPS: tuple[Callable[[Feeds, Warehouse], DataFrame], ...] = (
    _publish_top_sim,
    _publish_3g_event_count,
    _publish_duplicate_summary,
    _publish_total_cost,
    _publish_daily_usage,
)


def run_end_to_end(
    spark: SparkSession,
    stage_dir: str,
    target: str | None = None,
    load_time: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Validate staged inputs, load the four tables, publish all reports and return a summary row.

    Nothing is written if a feed is missing. Every step overwrites its output, so the job can be
    rerun after a failure.
    """
    Stage(spark, stage_dir).require_inputs()
    warehouse = Warehouse(spark, target)
    warehouse.publish(
        "row_counts", load_all_tables(spark, stage_dir, warehouse.folder, load_time)
    )
    feeds = warehouse.feeds()
    summaries = parallel_map(spark, lambda step: step(feeds, warehouse), _REPORT_STEPS)
    return warehouse.publish("answers", combine_single_rows(summaries))
