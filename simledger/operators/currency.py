"""Convert charges to euros using the latest exchange rate on or before the charge date."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.primitives.ordering import select_first_per_key
from simledger.primitives.rows import all_not_null, union_by_name

EURO = "EUR"


def get_latest_daily_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest valid ``eur_per_unit`` per uppercase ``curr_cd`` and quote ``day``.

    A valid rate is positive and finite. Ties on update time are broken by the lowest rate.
    """
    rate = F.col("eur_per_unit")
    valid_quotes = quotes.filter(
        all_not_null("curr_cd", "quote_dttm") & (rate > 0) & (rate < math.inf)
    )
    normalized = valid_quotes.withColumns(
        {"curr_cd": F.upper("curr_cd"), "day": F.col("quote_dttm")}
    )
    return select_first_per_key(
        normalized, ["curr_cd", "day"], latest=["upd_us"], lowest=["eur_per_unit"]
    )


def compute_cost_in_euros(charges: DataFrame, quotes: DataFrame) -> DataFrame:
    """Aggregate charges by month and uppercase currency, with euro costs and a euro grand total.

    Charges are aggregated by day before quotes are applied, so the number of days bounds the window
    size. Charges before a currency's first quote, or without a currency, count as
    ``unconverted_events``.
    """
    daily_charges = charges.groupBy(
        F.upper("curr_cd").alias("curr_cd"), clock.utc_date("evt_us").alias("day")
    ).agg(F.count("*").alias("events"), F.sum("cost").alias("cost"))
    latest_rate = F.last("eur_per_unit", True).over(
        Window.partitionBy("curr_cd").orderBy("day")
    )
    return (
        union_by_name([daily_charges, get_latest_daily_quotes(quotes)])
        .withColumn(
            "factor", F.when(F.col("curr_cd") == EURO, 1.0).otherwise(latest_rate)
        )
        .filter(all_not_null("events"))
        .groupBy(F.trunc("day", "month").alias("month"), "curr_cd")
        .agg(
            F.expr("sum(events) as event_count"),
            F.expr("sum(if(factor is null, events, 0)) as unconverted_events"),
            F.expr("sum(cost) as total_cost"),
            F.expr("sum(cost * factor) as cost_eur"),
        )
        .withColumn("grand_total_eur", F.sum("cost_eur").over(Window.partitionBy()))
    )
