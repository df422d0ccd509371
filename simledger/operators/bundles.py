"""What each SIM's usage would have cost on every bundle.

Pricing each event under each bundle would multiply the fact table by the number of bundles. Events
that the rate card can't tell apart are summed first, and each such kind of usage is priced once.
Bundles are then costed a shelf at a time, side by side in the columns of one row.
"""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.functions.usage import lowercase_tech
from simledger.operators.validity import rate_terms, rate_valid_at
from simledger.primitives.lookup import join_on, lookup_join
from simledger.primitives.ordering import select_first_per_key
from simledger.primitives.rows import all_not_null
from simledger.sources.scratch import materialize

_CODE_COLUMNS = ("cc1", "cc2", "tech")
_USAGE_TYPE_KEY = ("period", *_CODE_COLUMNS)

# Bundles per shelf: enough to cut the rows severalfold, few enough for generated code.
_SLOTS_PER_BUCKET = 16

# Costs this close, relatively, are a tie: floating-point sums depend on their order.
TIE_TOLERANCE = 1e-9


def _build_rate_periods(rates: DataFrame) -> DataFrame:
    """For each ``day`` that follows a change of rates within its month, the latest such change."""
    changes = F.explode(F.array("beg_dttm", F.date_add("end_dttm", 1))).alias("change")
    rest_of_month = F.sequence(F.unix_date("change"), F.unix_date(F.last_day("change")))
    return (
        rates.select(changes)
        .withColumn("day", F.explode(rest_of_month))
        .groupBy("day")
        .agg(F.max("change").alias("change"))
    )


def _aggregate_usage_by_type(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Volume per SIM, period of unchanged rates, and codes; null is any code that no rate names."""
    usage = traffic = events.filter(
        all_not_null("sid", "evt_us") & (F.col("mb") > 0)
    ).withColumns({"day": clock.to_epoch_day("evt_us"), "tech": lowercase_tech()})
    for code in _CODE_COLUMNS:
        named = (
            rate_terms(rates)
            .selectExpr(f"for_{code} as {code}", f"for_{code}")
            .distinct()
        )
        usage = lookup_join(usage, named, [code], "left", traffic=traffic)
        usage = usage.withColumn(code, F.col(f"for_{code}"))
    return (
        lookup_join(usage, _build_rate_periods(rates), ["day"], "left", traffic=traffic)
        .withColumn("period", F.coalesce("change", clock.utc_month("evt_us")))
        .groupBy("sid", *_USAGE_TYPE_KEY)
        .agg(F.sum("mb").alias("mb"))
    )


def _build_price_list(kinds: DataFrame, rates: DataFrame) -> DataFrame:
    """The winning rate of every bundle for each kind of usage, where it names price and currency.

    A kind is looked up under each way of leaving codes open, which makes the match an equi-join.
    """
    choices = [
        (
            F.col(code).alias(f"for_{code}"),
            F.lit(None).cast("string").alias(f"for_{code}"),
        )
        for code in _CODE_COLUMNS
    ]
    patterns = F.array_distinct(
        F.array(*(F.struct(*choice) for choice in product(*choices)))
    )
    candidates = join_on(
        kinds.select("*", F.inline(patterns)),
        rate_terms(rates),
        [f"for_{code}" for code in _CODE_COLUMNS],
        where=rate_valid_at(clock.start_of_day_micros("period")),
        nulls_match=True,
    )
    precedence = ["prio_nbr", "rt_amt", "curr_cd"]
    winners = select_first_per_key(
        candidates, [*_USAGE_TYPE_KEY, "bundle_id"], lowest=precedence
    )
    return winners.filter(all_not_null("rt_amt", "curr_cd")).drop("prio_nbr")


def _assign_bundle_buckets(rates: DataFrame) -> DataFrame:
    """Each currency's bundles in order of id, each at a ``place``: a ``slot`` of a ``shelf``."""
    by_id = Window.partitionBy("curr_cd").orderBy("bundle_id")
    offered = (
        rates.filter(all_not_null("curr_cd", "bundle_id"))
        .select("curr_cd", "bundle_id")
        .distinct()
    )
    return offered.withColumn("place", F.row_number().over(by_id) - 1).selectExpr(
        "*",
        f"place div {_SLOTS_PER_BUCKET} as shelf",
        f"place % {_SLOTS_PER_BUCKET} as slot",
    )


def _compute_bundle_costs(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Per SIM, month, currency and shelf: each slot's cost, null unless it prices all the usage."""
    slots = range(_SLOTS_PER_BUCKET)
    shelved = prices.groupBy(*_USAGE_TYPE_KEY, "curr_cd", "shelf").agg(
        *(
            F.expr(f"max(if(slot = {slot}, rt_amt, null)) as rt_{slot}")
            for slot in slots
        )
    )
    months = usage.withColumn("month", F.trunc("period", "month")).withColumn(
        "kinds", F.count("*").over(Window.partitionBy("sid", "month"))
    )
    costs = (
        F.expr(f"if(count(rt_{s}) = max(kinds), sum(mb * rt_{s}), null)") for s in slots
    )
    return (
        lookup_join(
            months,
            materialize(shelved),
            _USAGE_TYPE_KEY,
            nulls_match=True,
            traffic=usage,
        )
        .groupBy("sid", "month", "curr_cd", "shelf")
        .agg(F.array(*costs).alias("costs"))
    )


def find_cheapest_bundle(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Per SIM, month and currency: the bundles that price all of its usage, and the cheapest."""
    usage = materialize(_aggregate_usage_by_type(events, rates))
    shelves = _assign_bundle_buckets(rates)
    prices = _build_price_list(usage.select(*_USAGE_TYPE_KEY).distinct(), rates)
    quotes = _compute_bundle_costs(
        usage, prices.join(shelves, ["curr_cd", "bundle_id"])
    )

    group = ["sid", "month", "curr_cd"]
    costs = [F.col("costs")[slot] for slot in range(_SLOTS_PER_BUCKET)]
    best = F.min(F.array_min("costs"))
    first_tie = F.coalesce(
        *(F.when(cost <= F.col("limit"), i) for i, cost in enumerate(costs))
    )
    return (
        quotes.withColumn("best", best.over(Window.partitionBy(*group)))
        .withColumn("limit", F.col("best") + F.abs("best") * TIE_TOLERANCE)
        .groupBy(*group)
        .agg(
            F.sum(sum(cost.isNotNull().cast("int") for cost in costs)).alias("bundles"),
            F.min(F.col("shelf") * _SLOTS_PER_BUCKET + first_tie).alias("place"),
            best.alias("best_cost"),
        )
        .join(shelves, ["curr_cd", "place"])
        .select(*group, "bundles", "bundle_id", "best_cost")
    )
