"""Validity windows of installations, plans and rates, for use in interval joins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.primitives.intervals import (
    WindowIndex,
    as_windows,
    intersect_windows,
    aggregate_window_segments,
)
from simledger.primitives.rows import all_not_null


def install_windows(installs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return (``pid``, ``sim``) windows as [start, end). A null end is unbounded."""
    valid_installs = installs.filter(all_not_null("profile"))
    pid = F.col("profile").alias("pid")
    return as_windows(
        valid_installs, F.col("start_us"), F.col("end_us"), pid, "sim", *extra_cols
    )


def unbounded_install_windows(installs: DataFrame) -> DataFrame:
    """Return installation windows for plain costing, which treats them as always valid."""
    return installs.filter(all_not_null("profile")).selectExpr(
        "profile as pid",
        "sim",
        f"{clock.MIN_EPOCH_MICROS} as since",
        f"{clock.MAX_EPOCH_MICROS} as until",
    )


def plan_windows(plans: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return (``sim``, ``bundle_id``) windows as [start, end). A null end is unbounded."""
    valid_plans = plans.filter(all_not_null("asset_id", "bundle_id"))
    sim = F.col("asset_id").alias("sim")
    return as_windows(
        valid_plans, F.col("eff_us"), F.col("x_us"), sim, "bundle_id", *extra_cols
    )


def closed_plan_windows(plans: DataFrame) -> DataFrame:
    """Return end-inclusive plan windows for plain costing, dropping plans with a null end."""
    return plan_windows(
        plans.filter(all_not_null("x_us")).withColumn("x_us", F.col("x_us") + 1)
    )


def join_installs_to_plans(
    install_intervals: DataFrame,
    plan_intervals: DataFrame,
    events: DataFrame | None,
    **aggregations: Callable[[str], Column],
) -> DataFrame:
    """Join distinct installation windows to their SIM's plan windows, returning the intersections.

    A skewed SIM with many profiles and many plans would produce their Cartesian product. To avoid
    this, its plans are merged into segments using ``aggregations``, and its installations are
    narrowed to the timestamps of ``events``, if given. The result then grows at most with the
    number of events.
    """

    def reduce_skewed_inputs(
        installations: DataFrame, plans: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        if events is not None:
            installations = (
                WindowIndex(installations, ["pid"])
                .join(events.select("pid", "evt_us"), "evt_us")
                .distinct()
                .withColumns({"since": F.col("evt_us"), "until": F.col("evt_us") + 1})
                .drop("evt_us")
            )
        return installations, aggregate_window_segments(plans, ["sim"], **aggregations)

    return intersect_windows(
        install_intervals, plan_intervals, ["sim"], reduce_skewed_inputs
    )


def rate_windows(rates: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return each rate's ``bundle_id`` and whole-day window [``valid_since``, ``valid_until``)."""
    since = clock.start_of_day_micros("beg_dttm")
    until = clock.start_of_day_micros("end_dttm") + clock.DAY
    windows = as_windows(
        rates.filter(all_not_null("bundle_id")), since, until, "bundle_id", *extra_cols
    )
    return windows.withColumnsRenamed({"since": "valid_since", "until": "valid_until"})


def rate_terms(rates: DataFrame) -> DataFrame:
    """Return distinct rates with their validity windows and codes. A null code is a wildcard."""
    return rate_windows(
        rates,
        F.col("cc1").alias("for_cc1"),
        F.col("cc2").alias("for_cc2"),
        F.lower("tech_cd").alias("for_tech"),
        "prio_nbr",
        "rt_amt",
        "curr_cd",
    ).distinct()


def rate_valid_at(epoch_micros: Column) -> Column:
    return (F.col("valid_since") <= epoch_micros) & (
        epoch_micros < F.col("valid_until")
    )
