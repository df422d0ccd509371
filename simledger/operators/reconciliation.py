"""Reconcile the naive total cost with the corrected total, applying one correction per stage.

1. Apply naive rating.
2. Deduplicate events.
3. Match only installations active at the event time.
4. Make plan windows end-exclusive, and treat plans with a null end as open-ended.
5. Match only rates valid on the event date.
6. Keep only the top-ranked rate.

Stages 2 to 6 differ only in their dimensions. Their windows are unioned so that events are
deduplicated and joined once for all five stages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.model import Feeds
from simledger.operators import rating, validity
from simledger.operators.billing import get_billable_events
from simledger.operators.tariffs import (
    join_best_offer,
    prune_dominated_offers,
    rank_offers,
    profile_timeline,
)
from simledger.primitives.intervals import WindowIndex
from simledger.primitives.lookup import lookup_join
from simledger.primitives.rows import union_by_name
from simledger.sources.scratch import materialize


def _with_stage(stage: int, df: DataFrame) -> DataFrame:
    return df.withColumn("stage", F.lit(stage))


def _charges_while_installed(feeds: Feeds) -> DataFrame:
    """Return each profile's windows for stages 3 to 5, with charge sums per currency."""
    plan_intervals = validity.plan_windows(feeds.plans)
    rate_intervals = validity.rate_windows(feeds.rates, "rt_amt", "curr_cd")
    plan_rate_overlaps = (
        lookup_join(plan_intervals, rate_intervals, ["bundle_id"])
        .withColumn("since", F.greatest("since", "valid_since"))
        .withColumn("until", F.least("until", "valid_until"))
        .filter("since < until")
    )
    priced_plans = union_by_name(
        [
            _with_stage(
                3,
                rating.join_rate(
                    validity.closed_plan_windows(feeds.plans), feeds.rates
                ),
            ),
            _with_stage(4, rating.join_rate(plan_intervals, feeds.rates)),
            _with_stage(5, plan_rate_overlaps),
        ]
    )
    plan_charges = rating.aggregate_plan_charges(priced_plans, "stage", "curr_cd")
    install_intervals = validity.install_windows(feeds.installs)
    return rating.aggregate_windows_by_profile(
        install_intervals, plan_charges, feeds.events, rating.CHARGE_SUMS
    ).drop("sim")


def reconcile_costs(feeds: Feeds) -> DataFrame:
    """Return the charge count and total cost per stage and currency."""
    stages = [
        _with_stage(2, rating.aggregate_profile_charges(feeds, "curr_cd")),
        _charges_while_installed(feeds),
        _with_stage(
            6, profile_timeline(feeds.installs, feeds.plans, feeds.events).drop("sims")
        ),
    ]
    windows = materialize(
        union_by_name(stages).withColumnRenamed("curr_cd", "paired_curr_cd")
    )
    index = WindowIndex(windows, ["pid"], rating.CHARGE_SUMS)
    matched_events = index.join(
        get_billable_events(feeds.events), "evt_us", traffic=feeds.events
    )
    corrected_totals = (
        join_best_offer(
            matched_events,
            prune_dominated_offers(rank_offers(windows, feeds.rates)),
            "left",
        )
        .filter("stage < 6 or bundle_id is not null")
        .groupBy("stage", F.coalesce("curr_cd", "paired_curr_cd").alias("curr_cd"))
        .agg(
            F.expr("sum(coalesce(pairings, 1)) as charge_count"),
            F.expr("sum(mb * coalesce(rt_amt, rate_sum)) as total_cost"),
        )
    )
    naive_totals = rating.cost_by_currency(feeds).selectExpr(
        "1 as stage", "curr_cd", "event_count as charge_count", "total_cost"
    )
    return naive_totals.unionByName(corrected_totals)
