"""Upsert plan updates into the history and validate the result for overlapping versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.model import PLANS
from simledger.operators.plan_history import VERSION_COLUMNS
from simledger.operators.validity import plan_windows
from simledger.primitives.ordering import (
    RunningAggregate,
    select_first_per_key,
    add_running_aggregates,
)
from simledger.primitives.rows import all_not_null, union_by_name
from simledger.sources.conform import with_timestamps

# Ties on update time are broken by these columns, in ascending order.
_TIE_BREAKERS = ("bundle_id", "x_us", "why_cd")
_TIMESTAMPS = ("eff_dttm", "x_dttm", "upd_dttm")


def filter_valid_versions(plans: DataFrame) -> DataFrame:
    return plans.filter(all_not_null(*VERSION_COLUMNS))


def merge_versions(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Keep the most recently updated row per SIM and start time, preferring ``updates`` on ties.

    Both inputs must have ``crtd_dttm``; versions already in the history retain their original
    value. ``action`` is 'inserted', 'updated' or 'kept'.
    """
    tagged_inputs = history.selectExpr("*", "true as stored"), updates.selectExpr(
        "*", "false as stored"
    )
    merged = select_first_per_key(
        filter_valid_versions(union_by_name(tagged_inputs)),
        ["asset_id", "eff_us"],
        latest=["upd_us"],
        lowest=["stored", *_TIE_BREAKERS],
        also=[
            F.expr("bool_or(stored) as known"),
            F.expr(
                "coalesce(min(crtd_dttm) filter (where stored), min(crtd_dttm)) as crtd_dttm"
            ),
        ],
    )
    action = (
        F.when(F.col("stored"), "kept")
        .when(F.col("known"), "updated")
        .otherwise("inserted")
    )
    return with_timestamps(merged, *_TIMESTAMPS).select(
        *PLANS.columns, action.alias("action")
    )


def validate_merge(merged: DataFrame) -> DataFrame:
    """Count incoming versions, and those that overlap another, per SIM in a conformed merge result.

    When sorted by start, a window overlaps another if and only if it starts before an earlier one
    ends or ends after the next one starts. This avoids pairwise comparison.
    """
    is_incoming = F.col("action") != "kept"
    overlapping = add_running_aggregates(
        plan_windows(merged, "action"),
        "sim",
        ["since"],
        reached=RunningAggregate(F.max, "until"),
        next=RunningAggregate(F.min, "since", later=True),
    ).filter(is_incoming & F.expr("since < reached or next < until"))
    flags = union_by_name(
        [
            merged.select("asset_id", is_incoming.alias("incoming")),
            overlapping.selectExpr("sim as asset_id", "true as overlapping"),
        ]
    )
    return flags.groupBy("asset_id").agg(
        F.count_if("incoming").alias("incoming_versions"),
        F.count_if("overlapping").alias("overlapping_versions"),
        (F.count_if("overlapping") == 0).alias("accepted"),
    )


def get_latest_versions(plans: DataFrame) -> DataFrame:
    """Return each SIM's latest version by start time, even if expired. Supports streaming input."""
    latest_versions = select_first_per_key(
        filter_valid_versions(plans),
        ["asset_id"],
        latest=["eff_us", "upd_us"],
        lowest=_TIE_BREAKERS,
    )
    return with_timestamps(latest_versions, *_TIMESTAMPS).select(
        *PLANS.delivered_columns
    )
