"""Subscriber analysis: profiles and the SIMs they are installed on."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.functions.usage import usage_aggregates
from simledger.operators.rating import EVENT_COLUMNS
from simledger.operators.validity import install_windows, plan_windows
from simledger.primitives.graphs import connected_components, find_roots
from simledger.primitives.intervals import WindowIndex
from simledger.primitives.lookup import lookup_join
from simledger.primitives.ordering import (
    RunningAggregate,
    select_first_per_key,
    add_running_aggregates,
)
from simledger.primitives.rows import (
    count_occurrences,
    all_not_null,
    prefix_columns,
    repeat_rows,
    union_by_name,
)
from simledger.sources.conform import with_timestamps
from simledger.sources.scratch import materialize


def join_installation_at_time(events: DataFrame, installs: DataFrame) -> DataFrame:
    """Join each event to every installation of its profile that was active at the event time."""
    index = WindowIndex(install_windows(installs, "start_ts", "end_ts"), ["pid"])
    return index.join(events, "evt_us").select(
        *EVENT_COLUMNS, "sim", "start_ts", "end_ts"
    )


def find_attribution_mismatches(events: DataFrame, installs: DataFrame) -> DataFrame:
    """Aggregate usage per SIM and profile reported while the profile was only on other SIMs."""
    install_intervals = install_windows(
        installs.filter(all_not_null("sim"))
    ).selectExpr("pid", "sim as sid", "since", "until", "1 as open")
    valid_events = events.filter(all_not_null("sid", "pid", "evt_us"))
    # Run the anti join first: nearly all events match their reporting SIM, so few rows remain.
    unmatched_events = WindowIndex(
        install_intervals, ["pid", "sid"], sums=["open"]
    ).join(valid_events, "evt_us", "anti")
    return (
        WindowIndex(install_intervals.drop("sid"), ["pid"], sums=["open"])
        .join(unmatched_events, "evt_us", "semi", traffic=valid_events)
        .groupBy("sid", "pid")
        .agg(
            *usage_aggregates(),
            clock.to_timestamp(F.min("evt_us")).alias("first_seen"),
            clock.to_timestamp(F.max("evt_us")).alias("last_seen"),
        )
    )


def find_multi_profile_sims(events: DataFrame) -> DataFrame:
    """Find SIMs whose events reference multiple distinct ``profiles``."""
    profile_counts = (
        events.filter(all_not_null("sid"))
        .groupBy("sid")
        .agg(F.count_distinct("pid").alias("profiles"))
    )
    return profile_counts.filter(F.col("profiles") > 1)


def find_concurrent_installations(installs: DataFrame) -> DataFrame:
    """Find pairs of overlapping installations of the same profile on different SIMs.

    The later installation's start is looked up in the profile's windows, so the cost scales with
    the number of overlaps instead of quadratically with the number of installations per profile.
    """
    windows = materialize(
        count_occurrences(
            install_windows(installs.filter(all_not_null("sim"))), "copies"
        )
    )
    overlaps = (
        WindowIndex(windows, ["pid"])
        .join(prefix_columns(windows, "later_", ["pid"]), "later_since")
        .filter("if(since = later_since, sim < later_sim, sim != later_sim)")
        .select(
            F.col("pid").alias("profile"),
            F.least("sim", "later_sim").alias("sim_a"),
            F.greatest("sim", "later_sim").alias("sim_b"),
            clock.to_timestamp("later_since").alias("overlap_start"),
            clock.to_end_timestamp(F.least("until", "later_until")).alias(
                "overlap_end"
            ),
            F.expr("copies * later_copies as copies"),
        )
    )
    return repeat_rows(overlaps, "copies")


def build_subscriber_snapshot(
    installs: DataFrame, plans: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each installed profile's latest active SIM and plan (if any) at ``as_of``."""
    as_of_micros = clock.python_time_to_micros(as_of)
    is_active = (F.col("since") <= as_of_micros) & (F.col("until") > as_of_micros)
    active_installs = install_windows(
        installs.filter(all_not_null("sim")), "start_us"
    ).filter(is_active)
    active_plans = plan_windows(plans, "eff_us", "upd_us").filter(is_active)
    latest_installs = select_first_per_key(
        active_installs, ["pid"], latest=["start_us"], lowest=["sim"]
    )
    latest_plans = select_first_per_key(
        active_plans, ["sim"], latest=["eff_us", "upd_us"], lowest=["bundle_id"]
    )
    snapshot = lookup_join(
        latest_installs, latest_plans, ["sim"], "left", traffic=active_installs
    )
    return with_timestamps(snapshot, "start_ts", "eff_dttm").selectExpr(
        "pid as profile", "sim", "start_ts", "bundle_id", "eff_dttm"
    )


def compute_cohort_retention(installs: DataFrame, events: DataFrame) -> DataFrame:
    """Return active profiles and usage volume by first installation month and months elapsed."""
    cohorts = (
        installs.filter(all_not_null("profile", "start_us"))
        .groupBy(F.col("profile").alias("pid"))
        .agg(clock.utc_month(F.min("start_us")).alias("cohort_month"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_profiles")
    )
    months_since = F.expr(
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    return (
        events.filter(all_not_null("pid", "evt_us"))
        .groupBy("pid", clock.utc_month("evt_us").alias("month"))
        .agg(F.sum("mb").alias("mb"))
        .join(cohorts, "pid")
        .filter("month >= cohort_month")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_profiles"), F.sum("mb").alias("total_mb"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_profiles",
            "active_profiles",
            "total_mb",
        )
    )


def group_sims_by_shared_profiles(installs: DataFrame, events: DataFrame) -> DataFrame:
    """Assign each SIM to a connected component via shared profiles, and add the component's totals.

    Each of a profile's SIMs is linked to its lowest SIM ID, which needs one edge per installation.
    """
    sim_installs = installs.filter(all_not_null("sim")).select("profile", "sim")
    profile_sim_pairs = sim_installs.filter(all_not_null("profile")).distinct()
    anchors = profile_sim_pairs.groupBy("profile").agg(F.min("sim").alias("anchor"))
    edges = lookup_join(profile_sim_pairs, anchors, ["profile"]).selectExpr(
        "sim as a", "anchor as b"
    )
    components = connected_components(edges).selectExpr("node as sim", "root")
    sim_records = union_by_name(
        [
            sim_installs.selectExpr("sim", "true as installed"),
            anchors.selectExpr("anchor as sim", "profile"),
            events.selectExpr("sid as sim", "mb"),
        ]
    )
    members = materialize(
        sim_records.groupBy("sim")
        .agg(
            F.bool_or("installed").alias("installed"),
            F.count("profile").alias("profiles"),
            F.sum("mb").alias("mb"),
        )
        .filter("installed")
        .join(components, "sim", "left")
        .selectExpr("sim", "coalesce(root, sim) as group_id", "profiles", "mb")
    )
    group_totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_sims"),
        F.sum("profiles").alias("group_profiles"),
        F.coalesce(F.sum("mb"), F.lit(0.0)).alias("group_mb"),
    )
    return lookup_join(members.select("sim", "group_id"), group_totals, ["group_id"])


def trace_sim_swap_lineage(installs: DataFrame) -> DataFrame:
    """Return each SIM with its predecessor and the original SIM in its swap chain.

    A SIM's predecessor is the SIM that its first profile was installed on immediately before.
    """
    valid_installs = installs.filter(all_not_null("profile", "sim", "start_us"))
    deduplicated_installs = select_first_per_key(
        valid_installs, ["profile", "start_us"], lowest=["sim"]
    )
    predecessors = add_running_aggregates(
        deduplicated_installs,
        "profile",
        ["start_us"],
        previous=RunningAggregate(F.max, F.struct("start_us", "sim")),
    ).selectExpr("profile", "start_us", "previous.sim as predecessor")
    first_installs = select_first_per_key(
        valid_installs, ["sim"], lowest=["start_us", "profile"]
    )
    sims = materialize(
        lookup_join(first_installs, materialize(predecessors), ["profile", "start_us"])
    )
    edges = sims.filter(all_not_null("predecessor")).selectExpr(
        "sim as node", "predecessor as parent"
    )
    roots = find_roots(edges).withColumnRenamed("node", "sim")
    lineage = sims.join(roots, "sim", "left").selectExpr(
        "sim",
        "predecessor",
        "coalesce(root, sim) as origin_sim",
        "coalesce(steps, 0) as swaps",
    )
    origins = sims.filter(F.isnull("predecessor")).select(
        F.col("sim").alias("origin_sim"),
        clock.to_timestamp("start_us").alias("origin_start"),
    )
    return lookup_join(lineage, origins, ["origin_sim"])
