"""Tariff selection that assigns at most one charge to each event.

A candidate is an installation, a plan of its SIM and a rate of that bundle, all valid at the event
time, where the rate's ``cc1``, ``cc2`` and technology are each null or match the event. Candidates
are ranked by ``prio_nbr``, then by latest plan, latest installation, and lowest bundle, price,
currency and SIM.

The ranking doesn't depend on the event, so it is precomputed on the dimension tables:

* Each profile gets a *timeline* of non-overlapping segments. A segment lists its active bundles in
  order of precedence. That list is its *menu*.
* Each distinct menu gets its *offers*: the ranked rates of its bundles.

An event joins to one segment and takes the top-ranked matching offer. Selecting that offer needs
no aggregation over events, and the timeline join is the only large join.
"""

from itertools import compress

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simledger.functions.usage import lowercase_tech
from simledger.operators.rating import with_cost
from simledger.operators.validity import (
    install_windows,
    plan_windows,
    join_installs_to_plans,
    rate_terms,
)
from simledger.primitives.intervals import (
    WindowIndex,
    find_large_join_keys,
    aggregate_window_segments,
)
from simledger.primitives.lookup import join_on, lookup_join, broadcast_or_salt
from simledger.primitives.rows import (
    all_of,
    all_not_null,
    prefix_columns,
    union_by_name,
)
from simledger.sources.scratch import materialize

# Maximum offers per menu for a linear scan. Above this, offers are looked up by code instead.
MAX_SCANNED_OFFERS = 64

_PRICE_COLUMNS = ("position", "bundle_id", "prio_nbr", "rt_amt", "curr_cd")


def _windows(installs: DataFrame, plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    install_intervals = install_windows(
        installs.filter(all_not_null("sim")), "start_us"
    )
    return install_intervals.distinct(), plan_windows(plans, "eff_us").distinct()


def profile_timeline(
    installs: DataFrame, plans: DataFrame, events: DataFrame | None
) -> DataFrame:
    """Return the ``menu`` and its bundles' ``sims`` for each segment where a ``pid`` is installed.

    A menu is formatted like '1020,1010', and is empty while none of the profile's SIMs has a plan.
    Each bundle appears at most once, so its length is bounded by the number of bundles.
    """
    install_intervals, plan_intervals = _windows(installs, plans)
    install_plans = join_installs_to_plans(
        install_intervals, plan_intervals, events, eff_us=F.max
    )
    sort_key = F.expr("struct(-eff_us, -start_us, bundle_id, sim) as claim")
    windows = union_by_name(
        [
            install_plans.select("pid", "since", "until", "bundle_id", sort_key),
            install_intervals.select("pid", "since", "until"),
        ]
    )
    return (
        aggregate_window_segments(materialize(windows), ["pid"], claim=F.min)
        .groupBy("pid", "since", "until")
        .agg(F.sort_array(F.collect_list("claim")).alias("claims"))
        .selectExpr(
            "pid",
            "since",
            "until",
            "concat_ws(',', cast(claims.bundle_id as array<string>)) as menu",
            "claims.sim as sims",
        )
    )


def rank_offers(
    timeline: DataFrame, rates: DataFrame, lowest_priority_wins: bool = True
) -> DataFrame:
    """Return each menu's rates with their ``rank`` and their bundle's ``position`` in the menu.

    Each rate's validity window is clipped to the overall time range in which the menu occurs.
    """
    priority_order = F.asc_nulls_last if lowest_priority_wins else F.desc_nulls_last
    rank_window = Window.partitionBy("menu").orderBy(
        priority_order("prio_nbr"),
        "position",
        F.asc_nulls_last("rt_amt"),
        F.asc_nulls_last("curr_cd"),
    )
    bundles = F.posexplode(F.split("menu", ",").cast("array<bigint>"))
    return (
        timeline.filter(F.col("menu") != "")
        .groupBy("menu")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        .select("*", bundles.alias("position", "bundle_id"))
        .join(rate_terms(rates), "bundle_id")
        .withColumn("valid_since", F.greatest("valid_since", "since"))
        .withColumn("valid_until", F.least("valid_until", "until"))
        .filter("valid_since < valid_until")
        .withColumn("rank", F.row_number().over(rank_window))
        .drop("since", "until")
    )


def prune_dominated_offers(offers: DataFrame) -> DataFrame:
    """Drop offers always outranked by the top offer for the same codes; materialize the rest."""
    codes_window = Window.partitionBy("menu", "for_cc1", "for_cc2", "for_tech").orderBy(
        "rank"
    )
    not_dominated = "rank = best.rank or valid_since < best.valid_since or best.valid_until < valid_until"
    best_offer = F.first(F.struct("rank", "valid_since", "valid_until")).over(
        codes_window
    )
    return materialize(
        offers.withColumn("best", best_offer).filter(not_dominated).drop("best")
    )


def _event_codes() -> dict[str, Column]:
    return {
        "for_cc1": F.col("cc1"),
        "for_cc2": F.col("cc2"),
        "for_tech": lowercase_tech(),
    }


def offer_matches_event(prefix: str = "") -> Column:
    """Check that an offer matches the event's time and codes. Offer columns use ``prefix``."""
    is_valid = F.expr(f"{prefix}valid_since <= evt_us and evt_us < {prefix}valid_until")
    return is_valid & all_of(
        F.isnull(prefix + name) | (F.col(prefix + name) == event_code)
        for name, event_code in _event_codes().items()
    )


def join_best_offer(
    events_with_menu: DataFrame, offers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the best offer's price to events that have a ``menu``. ``how`` is inner or left."""
    if not offers.filter(F.col("rank") > MAX_SCANNED_OFFERS).isEmpty():
        return _join_best_offer_by_codes(events_with_menu, offers, how)
    events, offers, join_keys = broadcast_or_salt(events_with_menu, offers, ["menu"])
    candidates = join_on(events, offers, join_keys, how, where=offer_matches_event())
    is_outranked = (F.col("rival_rank") < F.col("rank")) & offer_matches_event("rival_")
    best_matches = join_on(
        candidates,
        prefix_columns(offers, "rival_", join_keys),
        join_keys,
        "anti",
        where=is_outranked,
    )
    return best_matches.select(*events_with_menu.columns, *_PRICE_COLUMNS)


def _join_best_offer_by_codes(
    events_with_menu: DataFrame, offers: DataFrame, how: str
) -> DataFrame:
    """Implement ``join_best_offer`` at a cost independent of the number of offers per menu.

    Rates have at most eight patterns of wildcard (null) codes. For each pattern in use, look up one
    offer by the event's menu and codes, then keep the top-ranked result.
    """
    codes = _event_codes()
    windows = offers.select(
        F.to_json(F.struct("menu", *codes)).alias("terms"),
        F.col("valid_since").alias("since"),
        F.col("valid_until").alias("until"),
        F.struct("rank", *_PRICE_COLUMNS).alias("offer"),
    )
    index = WindowIndex(
        materialize(aggregate_window_segments(windows, ["terms"], offer=F.min)),
        ["terms"],
    )
    events = events_with_menu.select(
        F.struct("*").alias("event"),
        "menu",
        "evt_us",
        *(event_code.alias(name) for name, event_code in codes.items()),
        F.lit(None).cast(windows.schema["offer"].dataType).alias("best"),
    )
    for pattern in offers.select(*map(F.isnotnull, codes)).distinct().collect():
        keyed_events = events.withColumn(
            "terms", F.to_json(F.struct("menu", *compress(codes, pattern)))
        )
        joined = index.join(keyed_events, "evt_us", "left")
        events = joined.withColumn("best", F.least("best", "offer")).select(
            *events.columns
        )
    priced = events if how == "left" else events.filter(all_not_null("best"))
    return priced.select("event.*", *(f"best.{name}" for name in _PRICE_COLUMNS))


class TariffPricer:
    """Prices a known set of events using a precomputed timeline and offers.

    Only rows from ``events`` may be priced: they are used to detect skewed profiles, and a skewed
    SIM's timeline covers only their timestamps. Use ``StreamingTariffPricer`` for other events.
    """

    def __init__(
        self,
        installs: DataFrame,
        plans: DataFrame,
        rates: DataFrame,
        events: DataFrame | None,
        lowest_priority_wins: bool = True,
    ):
        self.timeline = materialize(profile_timeline(installs, plans, events))
        self.offers = prune_dominated_offers(
            rank_offers(self.timeline, rates, lowest_priority_wins)
        )
        self._index = WindowIndex(self.timeline, ["pid"])
        self._traffic = events

    def cover(self, events: DataFrame) -> DataFrame:
        """Return events of installed profiles with their segment's ``menu`` and ``sims``."""
        return self._index.join(events, "evt_us", traffic=self._traffic)

    def charge(self, events: DataFrame) -> DataFrame:
        """Return events that have a candidate, with the best offer's columns and the ``cost``."""
        return self._price(self.cover(events), "inner")

    def account_for(self, events: DataFrame) -> DataFrame:
        """Return every event with its charge, if any, and a ``status`` explaining unbilled ones."""
        status = (
            F.when(F.isnull("evt_us"), "null_time")
            .when(F.isnull("pid"), "null_pid")
            .when(F.isnull("menu"), "no_installation")
            .when(F.col("menu") == "", "no_plan")
            .when(F.isnull("bundle_id"), "no_rate")
            .when(F.isnull("cost"), "no_amount")
            .otherwise("billed")
        )
        events_with_menu = self._index.join(events, "evt_us", "left", self._traffic)
        return self._price(events_with_menu, "left").withColumn("status", status)

    def _price(self, events_with_menu: DataFrame, how: str) -> DataFrame:
        priced = with_cost(join_best_offer(events_with_menu, self.offers, how))
        return priced.withColumn("sim", F.get("sims", "position"))


class StreamingTariffPricer:
    """Prices batches of events that aren't known in advance.

    The timeline is built once, except for profiles ever installed on a skewed SIM. Their timeline
    would cross join those profiles with all of the SIM's plans, so it is built per batch, for that
    batch's events only.
    """

    def __init__(self, installs: DataFrame, plans: DataFrame, rates: DataFrame):
        skewed_sims = materialize(
            find_large_join_keys(*_windows(installs, plans), ["sim"]).filter("crowded")
        )
        self._crowd = None
        if not skewed_sims.isEmpty():
            skewed_sim_installs = lookup_join(installs, skewed_sims, ["sim"], "semi")
            self._crowd = materialize(skewed_sim_installs.select("profile").distinct())
            affected_installs = materialize(
                lookup_join(installs, self._crowd, ["profile"], "semi")
            )
            sims = materialize(
                affected_installs.selectExpr("sim as asset_id").distinct()
            )
            self._tables = (
                affected_installs,
                materialize(lookup_join(plans, sims, ["asset_id"], "semi")),
                rates,
            )
            installs = lookup_join(installs, self._crowd, ["profile"], "anti")
        self._standing = TariffPricer(installs, plans, rates, None)

    def account_for(self, events: DataFrame) -> DataFrame:
        """Return every event with its charge and ``status``. See ``TariffPricer.account_for``."""
        if self._crowd is None:
            return self._standing.account_for(events)
        affected_profiles = self._crowd.toDF("pid")
        priced = [
            self._standing.account_for(
                lookup_join(events, affected_profiles, ["pid"], "anti")
            )
        ]
        affected_events = materialize(
            lookup_join(events, affected_profiles, ["pid"], "semi")
        )
        if not affected_events.isEmpty():
            priced.append(
                TariffPricer(*self._tables, affected_events).account_for(
                    affected_events
                )
            )
        return union_by_name(priced)
