"""Streaming jobs that incrementally maintain summary tables."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from simledger.functions import clock
from simledger.functions.usage import lowercase_tech, usage_aggregates
from simledger.model import EVENTS
from simledger.operators.billing import charge_aggregates
from simledger.operators.daily import daily_totals
from simledger.operators.duplicates import DUPLICATE_KEY
from simledger.operators.plan_updates import get_latest_versions
from simledger.operators.tariffs import StreamingTariffPricer
from simledger.primitives.lookup import join_on
from simledger.primitives.rows import cached, all_not_null
from simledger.sources.table import Table
from simledger.sources.warehouse import Warehouse
from simledger.streaming import sinks
from simledger.streaming.events import drop_duplicate_events

DAILY_USAGE_TABLE = "live_daily_usage"
TECH_WINDOWS_TABLE = "tech_windows"
CURRENT_PLANS_TABLE = "current_plans"
REVENUE_TABLE = "daily_revenue"
UNCHARGED_USAGE_TABLE = "uncharged_usage"
ALERTS_TABLE = "usage_alerts"


def daily_usage(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain daily event counts and megabytes. The state store holds one row per date."""
    return sinks.upsert_writer(
        daily_totals(events), warehouse, DAILY_USAGE_TABLE, ["event_date"]
    )


def tech_windows(
    events: DataFrame, warehouse: Warehouse, length: timedelta, slide: timedelta
) -> DataStreamWriter:
    """Total events and megabytes by technology and sliding window. The date range bounds state."""
    window = F.window(
        "evt_dttm",
        *(f"{clock.python_time_to_micros(d)} microseconds" for d in (length, slide)),
    )
    totals_df = (
        events.groupBy(window, lowercase_tech().alias("tech"))
        .agg(*usage_aggregates())
        .selectExpr("window.start as window_start", "window.end as window_end", "*")
        .drop("window")
    )
    return sinks.upsert_writer(
        totals_df, warehouse, TECH_WINDOWS_TABLE, ["window_start", "tech"]
    )


def current_plans(plans: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the latest plan version for each SIM. The state store holds one row per SIM."""
    return sinks.upsert_writer(
        get_latest_versions(plans), warehouse, CURRENT_PLANS_TABLE, ["asset_id"]
    )


def _add_stored_totals(
    totals_df: DataFrame, table: Table, key: Sequence[str]
) -> DataFrame:
    """Add the table's stored totals to a batch's totals for matching keys."""
    if not table.exists():
        return totals_df
    aliases = {name: f"stored_{name}" for name in totals_df.columns if name not in key}
    joined_df = join_on(
        totals_df,
        table.read().withColumnsRenamed(aliases),
        key,
        "left",
        nulls_match=True,
    )
    sum_exprs = {
        new: F.coalesce(F.col(new) + F.col(old), new, old)
        for new, old in aliases.items()
    }
    return joined_df.withColumns(sum_exprs).select(*totals_df.columns)


def revenue(
    events: DataFrame, pricer: StreamingTariffPricer, warehouse: Warehouse
) -> DataStreamWriter:
    """Sum charges by date, bundle and currency. Store uncharged events separately with a reason."""
    revenue_table = warehouse.table(REVENUE_TABLE)
    uncharged_table = warehouse.table(UNCHARGED_USAGE_TABLE)
    key = ["event_date", "bundle_id", "curr_cd"]

    def price_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("event_date", clock.utc_date("evt_us"))
        uncharged_event = F.when(
            F.isnull("bundle_id"), F.struct(*EVENTS.delivered_columns, "status")
        )
        result_df = pricer.account_for(dated_df).select(
            *key, "mb", "cost", uncharged_event.alias("missed")
        )
        with cached(result_df) as priced_df:
            if sinks.is_batch_pending(uncharged_table, batch_id):
                uncharged_df = priced_df.filter(all_not_null("missed")).select(
                    "missed.*"
                )
                uncharged_table.append(uncharged_df, batch_id=batch_id)
            if sinks.is_batch_pending(revenue_table, batch_id):
                totals_df = (
                    priced_df.filter(all_not_null("bundle_id"))
                    .groupBy(*key)
                    .agg(*charge_aggregates())
                )
                revenue_table.upsert(
                    _add_stored_totals(totals_df, revenue_table, key),
                    key,
                    batch_id=batch_id,
                )

    usage_df = events.select(*EVENTS.delivered_columns, "evt_us")
    return sinks.batch_writer(usage_df, warehouse, REVENUE_TABLE, price_batch)


def usage_alerts(
    events: DataFrame, warehouse: Warehouse, thresholds_mb: Sequence[int]
) -> DataStreamWriter:
    """Emit one alert per SIM, month and threshold, in the batch where usage first reaches it.

    Each batch emits its updated totals, which are anti-joined with stored alerts to avoid repeats.
    """
    usage_df = events.filter(all_not_null("sid", "evt_us") & (F.col("mb") > 0)).select(
        *DUPLICATE_KEY
    )
    thresholds = F.lit(sorted(set(thresholds_mb))).cast("array<bigint>")
    alerts_df = (
        drop_duplicate_events(usage_df)
        .groupBy("sid", clock.utc_month("evt_us").alias("month"))
        .agg(F.sum("mb").alias("mb_at_alert"))
        .select(
            "sid", "month", F.explode(thresholds).alias("threshold_mb"), "mb_at_alert"
        )
        .filter(F.col("mb_at_alert") >= F.col("threshold_mb"))
    )

    def append_new_alerts(table: Table, batch_df: DataFrame, batch_id: int) -> None:
        if table.exists():
            batch_df = batch_df.join(
                table.read(), ["sid", "month", "threshold_mb"], "anti"
            )
        table.append(batch_df, batch_id=batch_id)

    return sinks.table_writer(
        alerts_df, warehouse, ALERTS_TABLE, append_new_alerts
    ).outputMode("update")
