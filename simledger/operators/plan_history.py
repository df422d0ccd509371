"""Plan history analysis: overlap and gap detection, timeline repair, and bundle metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.operators.validity import plan_windows
from simledger.primitives.intervals import aggregate_window_segments
from simledger.primitives.ordering import (
    RunningAggregate,
    sessionize_spans,
    select_first_per_key,
    add_running_aggregates,
)
from simledger.primitives.rows import (
    count_occurrences,
    all_not_null,
    repeat_rows,
    union_by_name,
)
from simledger.sources.scratch import materialize

# Columns that must be non-null for a row to be a valid plan version.
VERSION_COLUMNS = ("asset_id", "bundle_id", "eff_dttm")


def find_plan_overlaps(plans: DataFrame) -> DataFrame:
    """Find versions that start before ('overlap') or at ('touch') the latest end of prior versions.

    Duplicate rows are collapsed for the scan. The first occurrence is compared with prior versions
    only, while the remaining duplicates are also compared with that first occurrence.
    """
    versions = plans.filter(all_not_null("asset_id", "eff_us")).select(
        "asset_id",
        "bundle_id",
        "eff_us",
        F.coalesce("x_us", F.lit(clock.MAX_EPOCH_MICROS)).alias("until"),
    )
    with_prior_end = add_running_aggregates(
        count_occurrences(versions, "equal"),
        "asset_id",
        ["eff_us", "until", "bundle_id"],
        reached=RunningAggregate(F.max, "until"),
    )
    first_occurrence = F.expr("struct(reached as prior, 1L as copies)")
    duplicates = F.expr(
        "struct(greatest(reached, until) as prior, equal - 1 as copies)"
    )
    overlaps = with_prior_end.select(
        "*", F.inline(F.array(first_occurrence, duplicates))
    ).filter("eff_us <= prior")
    return repeat_rows(overlaps, "copies").select(
        "asset_id",
        "bundle_id",
        clock.to_timestamp("eff_us").alias("eff_dttm"),
        clock.to_end_timestamp("until").alias("x_dttm"),
        clock.to_end_timestamp("prior").alias("prior_end"),
        F.expr("if(eff_us = prior, 'touch', 'overlap') as kind"),
    )


def find_plan_gaps(plans: DataFrame) -> DataFrame:
    """Find coverage gaps between each SIM's plans."""
    intervals = (
        plan_windows(plans).groupBy("sim", "since").agg(F.max("until").alias("until"))
    )
    return (
        add_running_aggregates(
            intervals, "sim", ["since"], reached=RunningAggregate(F.max, "until")
        )
        .filter("reached < since")
        .select(
            F.col("sim").alias("asset_id"),
            clock.to_timestamp("reached").alias("gap_start"),
            clock.to_timestamp("since").alias("gap_end"),
            F.expr("since - reached as gap_micros"),
        )
    )


def repair_plan_history(plans: DataFrame) -> DataFrame:
    """Build a non-overlapping timeline per SIM, merging adjacent periods on the same bundle.

    Overlaps are resolved by latest start time, then latest update time, then lowest bundle ID.
    An enclosing version therefore resumes when a version nested in it ends.
    """
    precedence = F.expr("struct(-eff_us, upd_us is null, -upd_us, bundle_id) as winner")
    segments = aggregate_window_segments(
        plan_windows(plans, precedence).drop("bundle_id"), ["sim"], winner=F.min
    )
    # Adjacent segments of the same bundle merge because their end (-1) and start (+1) cancel out.
    boundaries = F.expr(
        "inline(array(struct(since as at, 1 as step), struct(until as at, -1 as step)))"
    )
    changes = materialize(
        segments.select("sim", "winner.bundle_id", boundaries)
        .groupBy("sim", "bundle_id", "at")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    return (
        add_running_aggregates(
            changes,
            "sim",
            ["at", "step"],
            next=RunningAggregate(F.min, "at", later=True),
        )
        .filter("step > 0")
        .select(
            F.col("sim").alias("asset_id"),
            "bundle_id",
            clock.to_timestamp("at").alias("eff_dttm"),
            clock.to_end_timestamp("next").alias("x_dttm"),
        )
    )


def summarize_plan_migrations(plans: DataFrame) -> DataFrame:
    """Return migration count, distinct SIMs and mean days on the source bundle per bundle pair."""
    versions = select_first_per_key(
        plans.filter(all_not_null(*VERSION_COLUMNS)),
        ["asset_id", "eff_us"],
        latest=["upd_us"],
        lowest=["bundle_id"],
    )

    def with_previous_version(df: DataFrame) -> DataFrame:
        previous = RunningAggregate(F.max, F.struct("eff_us", "bundle_id"))
        return add_running_aggregates(df, "asset_id", ["eff_us"], previous=previous)

    # Drop renewals so that the row before a migration marks when the SIM joined the source bundle.
    bundle_changes = with_previous_version(versions).filter(
        "not previous.bundle_id <=> bundle_id"
    )
    return (
        with_previous_version(
            materialize(bundle_changes.select("asset_id", "eff_us", "bundle_id"))
        )
        .filter(all_not_null("previous"))
        .groupBy(
            F.expr("previous.bundle_id as from_bundle"),
            F.expr("bundle_id as to_bundle"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("asset_id").alias("sims"),
            F.avg(F.expr("eff_us - previous.eff_us") / clock.DAY).alias(
                "mean_stay_days"
            ),
        )
    )


def _ceil_to_day(micros_col: str) -> Column:
    return -clock.floor_div(-F.col(micros_col), clock.DAY)


def count_daily_sims_by_bundle(
    plans: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count SIMs active at midnight, and SIMs that joined or left, per date and bundle.

    Each membership produces one join delta and one leave delta instead of a row per day, so window
    partition size is bounded by the number of days in the range.
    """
    baseline_day = clock.python_time_to_micros(start_date) // clock.DAY - 1
    end_day = clock.python_time_to_micros(end_date) // clock.DAY
    spans = (
        plan_windows(plans)
        .withColumn("first", F.greatest(_ceil_to_day("since"), F.lit(baseline_day)))
        .withColumn("last", F.least(_ceil_to_day("until") - 1, F.lit(end_day)))
        .filter("first <= last")
        .groupBy("sim", "bundle_id", "first")
        .agg(F.max("last").alias("last"))
    )
    join_delta = F.expr("struct(burst_start as day, 1 as step)")
    leave_delta = F.expr("struct(last + 1 as day, -1 as step)")
    deltas = (
        sessionize_spans(spans, ["sim", "bundle_id"], gap=1)
        .groupBy("sim", "bundle_id", "burst_start")
        .agg(F.max("last").alias("last"))
        .select("bundle_id", F.inline(F.array(join_delta, leave_delta)))
    )
    bundles = (
        plans.filter(all_not_null(*VERSION_COLUMNS)).select("bundle_id").distinct()
    )
    date_spine = bundles.withColumn(
        "day", F.explode(F.sequence(F.lit(baseline_day), F.lit(end_day)))
    )
    cumulative_window = Window.partitionBy("bundle_id").orderBy("day")
    return (
        union_by_name([deltas, date_spine])
        .groupBy("bundle_id", "day")
        .agg(
            F.expr("count_if(step > 0) as joined_sims"),
            F.expr("count_if(step < 0) as left_sims"),
        )
        .select(
            F.date_from_unix_date(F.col("day").cast("int")).alias("report_date"),
            "bundle_id",
            F.sum(F.expr("joined_sims - left_sims"))
            .over(cumulative_window)
            .alias("active_sims"),
            "joined_sims",
            "left_sims",
        )
        .filter(F.col("report_date").between(start_date, end_date))
    )
