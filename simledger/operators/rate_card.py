"""Rate card analysis: rate utilisation and coverage gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.functions.clock import MIN_EPOCH_MICROS, MAX_EPOCH_MICROS
from simledger.model import Feeds
from simledger.operators.billing import charge_aggregates, compute_charges
from simledger.operators.validity import plan_windows, rate_windows
from simledger.primitives.lookup import join_on, lookup_join
from simledger.primitives.ordering import RunningAggregate, add_running_aggregates
from simledger.primitives.rows import count_occurrences, all_not_null
from simledger.sources.scratch import materialize

_PRICE_COLUMNS = ("bundle_id", "prio_nbr", "rt_amt", "curr_cd")


def compute_rate_utilisation(feeds: Feeds) -> DataFrame:
    """Return ``rate_rows`` and charge totals per bundle, priority, price and currency."""
    prices = count_occurrences(
        feeds.rates.filter(all_not_null("bundle_id")).select(*_PRICE_COLUMNS),
        "rate_rows",
    )
    charge_totals = (
        compute_charges(feeds).groupBy(*_PRICE_COLUMNS).agg(*charge_aggregates())
    )
    return join_on(
        prices, charge_totals, _PRICE_COLUMNS, "left", nulls_match=True
    ).fillna({"event_count": 0})


def find_rate_card_gaps(plans: DataFrame, rates: DataFrame) -> DataFrame:
    """Find each bundle's maximal date ranges with no default rate and count the affected ``sims``.

    A default rate has null ``cc1``, ``cc2`` and ``tech_cd``. A null date means that the gap is
    unbounded on that side. Gaps that affect no SIM are omitted.
    """
    plan_intervals = plan_windows(plans)
    default_rates = rate_windows(
        rates.filter(F.coalesce("cc1", "cc2", "tech_cd").isNull())
    )
    # Add a sentinel rate at the maximum timestamp to detect the gap after a bundle's last rate.
    sentinels = plan_intervals.select("bundle_id").distinct()
    sentinels = sentinels.withColumns(
        {"valid_since": F.lit(MAX_EPOCH_MICROS), "valid_until": F.lit(MAX_EPOCH_MICROS)}
    )
    with_prior_end = add_running_aggregates(
        materialize(default_rates.unionByName(sentinels)),
        "bundle_id",
        ["valid_since"],
        reached=RunningAggregate(F.max, "valid_until"),
    )
    gaps = with_prior_end.fillna({"reached": MIN_EPOCH_MICROS}).filter(
        "reached < valid_since"
    )
    overlaps_gap = F.expr("since < valid_since and reached < until")
    return (
        lookup_join(plan_intervals, gaps, ["bundle_id"], where=overlaps_gap)
        .groupBy(
            "bundle_id",
            clock.utc_date(F.nullif("reached", F.lit(MIN_EPOCH_MICROS))).alias(
                "first_date"
            ),
            clock.utc_date(F.nullif("valid_since", F.lit(MAX_EPOCH_MICROS)) - 1).alias(
                "last_date"
            ),
        )
        .agg(F.count_distinct("sim").alias("sims"))
    )
