"""Naive rating: join each event to every matching installation, plan and rate.

An event matches its profile's installations, those SIMs' plans whose window contains the event time
(both bounds inclusive), and those bundles' rates. No other join conditions apply. This charges some
events multiple times, misses others and sums across currencies; ``billing`` corrects these issues.

Installations and plans are joined first, so events go through only one large join. Duplicate
dimension rows are collapsed into a count, which is expanded only for reports that list each match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger.functions.clock import MIN_EPOCH_MICROS
from simledger.model import Feeds
from simledger.operators.validity import (
    closed_plan_windows,
    unbounded_install_windows,
    join_installs_to_plans,
    rate_valid_at,
    rate_windows,
)
from simledger.primitives.intervals import (
    WindowIndex,
    max_segments_per_key,
    aggregate_window_segments,
)
from simledger.primitives.lookup import lookup_join
from simledger.primitives.rows import (
    count_occurrences,
    all_not_null,
    repeat_rows,
    union_by_name,
)
from simledger.sources.scratch import materialize

# Columns that identify an event in event-level reports.
EVENT_COLUMNS = ("sid", "pid", "evt_dttm", "mb")
RATED_COLUMNS = (
    *EVENT_COLUMNS,
    "tech",
    "sim",
    "bundle_id",
    "rt_amt",
    "curr_cd",
    "cost",
)

# Per-window totals: the number of matches for an event, and the sum of their per-MB rates.
CHARGE_SUMS = ("pairings", "rate_sum")

# Match outcomes for an event with a known profile, from least to most complete.
_MATCH_STAGES = ("null_sim", "no_plan", "no_rate", "costed")


def with_cost(rated_events: DataFrame) -> DataFrame:
    """Add an unrounded ``cost`` column, which is null if the volume or rate is null."""
    return rated_events.withColumn("cost", F.col("mb") * F.col("rt_amt"))


def join_profile(events: DataFrame, installs: DataFrame) -> DataFrame:
    """Join each event to the ``sim`` of every installation of its profile, regardless of time."""
    return lookup_join(
        events, installs.select(F.col("profile").alias("pid"), "sim"), ["pid"]
    )


def aggregate_windows_by_profile(
    install_intervals: DataFrame,
    plan_intervals: DataFrame,
    events: DataFrame,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Map SIM plan windows to profiles, weighting ``sum_columns`` by the installation count."""
    install_counts = count_occurrences(
        install_intervals.filter(all_not_null("sim")), "installs"
    )
    profile_windows = join_installs_to_plans(
        install_counts, plan_intervals, events, **dict.fromkeys(sum_columns, F.sum)
    )
    weighted_sums = {name: F.col(name) * F.col("installs") for name in sum_columns}
    return profile_windows.withColumns(weighted_sums).drop("installs")


def aggregate_plan_charges(priced_plans: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``CHARGE_SUMS`` for plan windows that are already joined to their rates."""
    return priced_plans.groupBy("sim", "since", "until", *group_columns).agg(
        F.count("*").alias("pairings"), F.sum("rt_amt").alias("rate_sum")
    )


def aggregate_profile_charges(feeds: Feeds, *group_columns: str) -> DataFrame:
    """Return the windows of each ``pid`` with the ``CHARGE_SUMS`` that apply to events in them."""
    plan_charges = aggregate_plan_charges(
        join_rate(closed_plan_windows(feeds.plans), feeds.rates), *group_columns
    )
    install_intervals = unbounded_install_windows(feeds.installs)
    return aggregate_windows_by_profile(
        install_intervals, plan_charges, feeds.events, CHARGE_SUMS
    ).drop("sim")


def _join_windows(
    events: DataFrame, windows: DataFrame, sum_columns: Sequence[str] = ()
) -> DataFrame:
    index = WindowIndex(materialize(windows), ["pid"], sum_columns)
    return index.join(events, "evt_us").drop("since", "until")


def join_plan_at_time(
    events: DataFrame, installs: DataFrame, plans: DataFrame
) -> DataFrame:
    """Add ``sim`` and ``bundle_id`` to events, with one row per matching installation and plan."""
    plan_counts = count_occurrences(closed_plan_windows(plans), "paths")
    windows = aggregate_windows_by_profile(
        unbounded_install_windows(installs), plan_counts, events, ["paths"]
    )
    return repeat_rows(_join_windows(events, windows), "paths", shuffle=False)


def join_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each row to every rate for its bundle."""
    return lookup_join(
        df, rates.select("bundle_id", "rt_amt", "curr_cd"), ["bundle_id"]
    )


def join_rate_at_date(events_with_plan: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each event to its bundle's rates that are valid on the event date, and add ``cost``."""
    date_columns = F.col("beg_dttm").alias("rate_from"), F.col("end_dttm").alias(
        "rate_to"
    )
    rate_intervals = rate_windows(rates, *date_columns, "rt_amt", "curr_cd")
    return with_cost(
        lookup_join(
            events_with_plan,
            rate_intervals,
            ["bundle_id"],
            where=rate_valid_at(F.col("evt_us")),
        )
    )


def rate_usage(feeds: Feeds) -> DataFrame:
    """Return one rated row per matching event, installation, plan and rate."""
    events_with_plan = join_plan_at_time(feeds.events, feeds.installs, feeds.plans)
    return with_cost(join_rate(events_with_plan, feeds.rates)).select(*RATED_COLUMNS)


def cost_by_currency(feeds: Feeds, *group_columns: str) -> DataFrame:
    """Aggregate totals by currency and optional event columns, without expanding each match."""
    return (
        _join_windows(
            feeds.events, aggregate_profile_charges(feeds, "curr_cd"), CHARGE_SUMS
        )
        .groupBy("curr_cd", *group_columns)
        .agg(
            F.expr("sum(pairings) as event_count"),
            F.expr("sum(mb * pairings) as total_mb"),
            F.expr("sum(mb * rate_sum) as total_cost"),
        )
    )


def compute_cost_breakdown(feeds: Feeds) -> DataFrame:
    """Return match count, volume and cost per currency and raw ``tech``, highest cost first."""
    return cost_by_currency(feeds, "tech").orderBy(F.desc_nulls_last("total_cost"))


def total_cost(subtotals: DataFrame) -> DataFrame:
    """Sum a cost breakdown across currencies. The total is null if nothing was charged."""
    return subtotals.agg(F.sum("total_cost").alias("total_cost"))


def find_double_counted_events(feeds: Feeds) -> DataFrame:
    """Find events with more than one match.

    Matches are pre-aggregated per profile and time segment to avoid grouping events after the join.
    """
    charges = materialize(aggregate_profile_charges(feeds))
    segments = aggregate_window_segments(
        charges, ["pid"], pairings=F.sum, rate_sum=F.sum
    )
    multi_match_segments = materialize(segments.filter("pairings > 1"))
    index = WindowIndex(
        multi_match_segments, ["pid"], at_most=max_segments_per_key(charges, ["pid"])
    )
    return index.join(feeds.events, "evt_us").selectExpr(
        *EVENT_COLUMNS, "pairings as match_count", "mb * rate_sum as total_cost"
    )


def _match_stage(condition: Column, true_stage: str, false_stage: str) -> Column:
    return (
        F.when(condition, _MATCH_STAGES.index(true_stage))
        .otherwise(_MATCH_STAGES.index(false_stage))
        .alias("reach")
    )


def find_uncosted_events(feeds: Feeds) -> DataFrame:
    """Find events that match no rate, with a ``reason`` based on their most complete match."""
    install_intervals = unbounded_install_windows(feeds.installs).distinct()
    install_stages = install_intervals.select(
        "*", _match_stage(F.isnull("sim"), "null_sim", "no_plan")
    )
    priced_bundles = feeds.rates.select(
        "bundle_id", F.lit(True).alias("priced")
    ).distinct()
    plans = lookup_join(
        closed_plan_windows(feeds.plans), priced_bundles, ["bundle_id"], "left"
    )
    plans = plans.select(
        "sim", "since", "until", _match_stage(F.col("priced"), "costed", "no_rate")
    )
    plan_stages = join_installs_to_plans(
        install_intervals.filter(all_not_null("sim")), plans, feeds.events, reach=F.max
    )
    windows = materialize(union_by_name([install_stages, plan_stages]).drop("sim"))
    max_stage_segments = aggregate_window_segments(windows, ["pid"], reach=F.max)
    # Look up null event times at a sentinel timestamp that no plan covers.
    events_with_time = feeds.events.withColumn(
        "at", F.coalesce("evt_us", F.lit(MIN_EPOCH_MICROS))
    )
    reason = (
        F.when(F.isnull("pid"), "null_pid")
        .when(F.isnull("reach"), "no_profile")
        .otherwise(F.get(F.lit(list(_MATCH_STAGES)), "reach"))
    )
    return (
        WindowIndex(
            materialize(max_stage_segments),
            ["pid"],
            at_most=max_segments_per_key(windows, ["pid"]),
        )
        .join(events_with_time, "at", "left")
        .select(*EVENT_COLUMNS, reason.alias("reason"))
        .filter(F.col("reason") != "costed")
    )
