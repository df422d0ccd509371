"""Corrected costing: duplicates are removed, and each event is charged at most once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.functions.usage import usage_aggregates
from simledger.model import Feeds
from simledger.operators.duplicates import DEDUP_ORDER, DUPLICATE_KEY, get_first_copies
from simledger.operators.rating import EVENT_COLUMNS, RATED_COLUMNS, with_cost
from simledger.operators.tariffs import (
    TariffPricer,
    join_best_offer,
    prune_dominated_offers,
    rank_offers,
    offer_matches_event,
)
from simledger.primitives.lookup import join_on, broadcast_or_salt
from simledger.primitives.ordering import top_k
from simledger.primitives.rows import (
    all_of,
    count_occurrences,
    all_not_null,
    prefix_columns,
    repeat_rows,
    union_by_name,
)
from simledger.sources.conform import with_timestamps
from simledger.sources.scratch import materialize

BILL_KEY = ("sim", "month", "bundle_id", "curr_cd")
NEGLIGIBLE_AMOUNT = 1e-9

_CHARGE_COLUMNS = ("rt_amt", "curr_cd", "cost")


def get_billable_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and drop the columns that pricing doesn't use."""
    return get_first_copies(events, DEDUP_ORDER[: DEDUP_ORDER.index("tech") + 1])


def charge_aggregates() -> tuple[Column, ...]:
    """Return the aggregate expressions ``event_count``, ``total_mb`` and ``total_cost``."""
    return *usage_aggregates(), F.sum("cost").alias("total_cost")


def _build_tariffs(feeds: Feeds, lowest_priority_wins: bool = True) -> TariffPricer:
    return TariffPricer(
        feeds.installs, feeds.plans, feeds.rates, feeds.events, lowest_priority_wins
    )


def compute_charges(feeds: Feeds) -> DataFrame:
    """Return one charge for each deduplicated event that can be priced."""
    return _build_tariffs(feeds).charge(get_billable_events(feeds.events))


def rated_usage_strict(feeds: Feeds, lowest_priority_wins: bool = True) -> DataFrame:
    """Return one rated row for each event that can be priced, including duplicates."""
    return (
        _build_tariffs(feeds, lowest_priority_wins)
        .charge(feeds.events)
        .select(*RATED_COLUMNS)
    )


def corrected_cost_breakdown(feeds: Feeds) -> DataFrame:
    """Aggregate charges by currency and technology, without normalising either."""
    return compute_charges(feeds).groupBy("curr_cd", "tech").agg(*charge_aggregates())


def monthly_sim_bills(feeds: Feeds) -> DataFrame:
    """Aggregate charges by billed SIM, usage month, bundle and currency."""
    event_count, *sums = charge_aggregates()
    return (
        compute_charges(feeds)
        .groupBy(
            "sim", clock.utc_month("evt_us").alias("month"), "bundle_id", "curr_cd"
        )
        .agg(event_count, F.count_if(F.isnull("cost")).alias("unpriced_events"), *sums)
    )


def unbilled_usage(feeds: Feeds) -> DataFrame:
    """Return the deduplicated event count and volume per month and billing status."""
    return (
        _build_tariffs(feeds)
        .account_for(get_billable_events(feeds.events))
        .groupBy(clock.utc_month("evt_us").alias("month"), "status")
        .agg(*usage_aggregates())
    )


def find_ambiguous_prices(feeds: Feeds) -> DataFrame:
    """Find events whose top-priority candidate offers have conflicting prices.

    A semi-join selects those events first, so only they are aggregated to count their candidates.
    """
    pricer = _build_tariffs(feeds)
    offers = materialize(rank_offers(pricer.timeline, feeds.rates))
    charges, offers, join_keys = broadcast_or_salt(
        pricer.charge(feeds.events), offers, ["menu"]
    )
    candidates = prefix_columns(offers, "rival_", join_keys)
    is_tied = F.expr("rival_prio_nbr <=> prio_nbr") & offer_matches_event("rival_")
    price_differs = F.expr(
        "not (rival_rt_amt <=> rt_amt and rival_curr_cd <=> curr_cd)"
    )
    match_cols = [*join_keys, "evt_us", "cc1", "cc2", "tech"]
    ambiguous = join_on(
        charges, candidates, join_keys, "semi", where=price_differs & is_tied
    )
    event_counts = count_occurrences(
        ambiguous.select(*EVENT_COLUMNS, "prio_nbr", *match_cols), "copies"
    )
    price_stats = (
        join_on(event_counts, candidates, join_keys, where=is_tied)
        .groupBy(*event_counts.columns)
        .agg(
            # The size of these sets is bounded by the number of offers per ``menu`` key.
            F.expr(
                "bigint(size(collect_set(struct(rival_rt_amt, rival_curr_cd)))) as prices"
            ),
            F.expr("bigint(size(collect_set(rival_bundle_id))) as bundles"),
            F.min("rival_rt_amt").alias("min_rt_amt"),
            F.max("rival_rt_amt").alias("max_rt_amt"),
        )
    )
    return repeat_rows(price_stats.drop(*match_cols), "copies")


def compare_bills(previous: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Return the previous and refreshed event count and cost of every bill in either input.

    A bill missing from one input has a count of 0 and a null cost on that side.
    """
    previous_totals = previous.selectExpr(
        *BILL_KEY, "event_count as events", "total_cost as cost"
    )
    return (
        union_by_name([previous_totals, refreshed])
        .groupBy(*BILL_KEY)
        .agg(
            F.expr("coalesce(sum(events), 0) as previous_events"),
            F.expr("sum(cost) as previous_cost"),
            F.expr("coalesce(sum(event_count), 0) as event_count"),
            F.expr("sum(total_cost) as total_cost"),
        )
    )


def _price_with_prefix(
    prefix: str, covered_events: DataFrame, offers: DataFrame
) -> DataFrame:
    priced = with_cost(join_best_offer(covered_events, offers, "left"))
    sim = F.get("sims", "position").alias(f"{prefix}_sim")
    charge_cols = [F.col(name).alias(f"{prefix}_{name}") for name in _CHARGE_COLUMNS]
    return priced.select(*covered_events.columns, sim, *charge_cols)


def _price_with_both_rate_cards(feeds: Feeds, revised_rates: DataFrame) -> DataFrame:
    """Return deduplicated events with their SIM and charge under the ``old_`` and ``new_`` rates.

    The timeline doesn't depend on the rate card, so events are deduplicated and joined to it once.
    """
    pricer = _build_tariffs(feeds)
    old_charges = _price_with_prefix(
        "old", pricer.cover(get_billable_events(feeds.events)), pricer.offers
    )
    return _price_with_prefix(
        "new",
        old_charges,
        prune_dominated_offers(rank_offers(pricer.timeline, revised_rates)),
    )


def _any_column_changed(*columns: str) -> Column:
    return ~all_of(
        F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in columns
    )


def rerate(feeds: Feeds, revised_rates: DataFrame) -> DataFrame:
    """Return deduplicated events whose price or currency changes under a revised rate card."""
    changed = _price_with_both_rate_cards(feeds, revised_rates).filter(
        _any_column_changed("rt_amt", "curr_cd")
    )
    charge_cols = (
        f"{prefix}_{name}" for prefix in ("old", "new") for name in _CHARGE_COLUMNS
    )
    return changed.select("sid", "evt_dttm", "mb", *charge_cols)


def compute_adjustments(feeds: Feeds, revised_rates: DataFrame) -> DataFrame:
    """Compute the credit or debit note per SIM, month and currency under a revised rate card.

    A changed charge is reversed on its old account and billed on its new one. Amounts are never
    netted across currencies, and an account whose adjustments net to zero gets no note.
    """
    # Count an event only once if its account is unchanged.
    entries_sql = """inline(array(
        struct(old_sim as sim, old_curr_cd as curr_cd, old_cost, 0d as new_cost, true as counts),
        struct(new_sim as sim, new_curr_cd as curr_cd, 0d as old_cost, new_cost, moved as counts)))
    """
    amount = F.col("new_cost") - F.col("old_cost")
    note_type = F.when(amount > 0, "debit").otherwise("credit").alias("note_type")
    account_key = ["sim", "month", "curr_cd"]
    return (
        _price_with_both_rate_cards(feeds, revised_rates)
        .filter(_any_column_changed("sim", "rt_amt", "curr_cd"))
        .withColumn("moved", _any_column_changed("sim", "curr_cd"))
        .select(clock.utc_month("evt_us").alias("month"), F.expr(entries_sql))
        .filter(all_not_null("sim"))
        .groupBy(*account_key)
        .agg(
            F.count_if("counts").alias("event_count"),
            *(
                F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
                for name in ("old_cost", "new_cost")
            ),
        )
        .filter(F.abs(amount) > NEGLIGIBLE_AMOUNT)
        .select(
            *account_key,
            note_type,
            "event_count",
            "old_cost",
            "new_cost",
            amount.alias("amount"),
        )
    )


def sample_charges_for_audit(feeds: Feeds, sample_size: int, seed: int) -> DataFrame:
    """Return a uniform random sample of up to ``sample_size`` charges per bundle.

    Sampling uses a hash of the seed and record key, so row order and file layout don't affect it.
    """
    charges = materialize(
        compute_charges(feeds).select("bundle_id", *DUPLICATE_KEY, "curr_cd", "cost")
    )
    bundle_counts = charges.groupBy("bundle_id").agg(
        F.count("*").alias("bundle_charges")
    )
    hashed = charges.withColumn("lot", F.xxhash64(F.lit(seed), *DUPLICATE_KEY))
    sampled = top_k(
        hashed, ["bundle_id"], ["lot", *DUPLICATE_KEY], sample_size, "sample_no"
    )
    return with_timestamps(sampled.join(bundle_counts, "bundle_id"), "evt_dttm").select(
        "bundle_id",
        "sample_no",
        "bundle_charges",
        "sid",
        "evt_dttm",
        "mb",
        "curr_cd",
        "cost",
    )
