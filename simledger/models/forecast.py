"""Forecast daily usage per technology several weeks ahead.

The forecast averages two complementary estimates. The recent mean for the same weekday adapts
quickly but is sensitive to outliers. The recent median level, scaled by the weekday seasonality of
the full history, is robust to outliers but slow to adapt to a new pattern.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.functions.usage import TECHS, lowercase_tech, mb_or_zero
from simledger.operators.daily import build_date_spine

RECENT_DAYS = 28


def daily_usage_by_tech(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return ``actual_mb`` per technology and date in an inclusive range, filling gaps with 0."""
    usage = events.select(
        lowercase_tech().alias("tech"),
        clock.utc_date("evt_us").alias("event_date"),
        mb_or_zero().alias("mb"),
    ).filter(
        F.col("tech").isin(*TECHS) & F.col("event_date").between(start_date, end_date)
    )
    spine = build_date_spine(events.sparkSession, start_date, end_date).select(
        F.explode(F.lit(list(TECHS))).alias("tech"),
        "event_date",
        F.lit(0.0).alias("mb"),
    )
    return (
        usage.unionByName(spine)
        .groupBy("tech", "event_date")
        .agg(F.sum("mb").alias("actual_mb"))
    )


def forecast(series: DataFrame, train_end_date: date) -> DataFrame:
    """Return the rows after ``train_end_date`` with a ``forecast_mb`` fitted on the earlier rows.

    Each window partition holds one technology's dates, so its size is bounded by the date range.
    """
    tech_window = Window.partitionBy("tech")
    weekday_window = Window.partitionBy("tech", "weekday")
    age_days = F.datediff(F.lit(train_end_date), "event_date")
    train_mb = F.when(
        (age_days >= 0) & (F.abs("actual_mb") < float("inf")), F.col("actual_mb")
    )
    recent_mb = F.when(age_days < RECENT_DAYS, train_mb)
    estimates = (
        series.withColumn("weekday", F.weekday("event_date"))
        .withColumns(
            {
                "quick": F.avg(recent_mb).over(weekday_window),
                "profile": F.median(train_mb).over(weekday_window),
            }
        )
        .withColumn(
            "level", F.median(F.try_divide(recent_mb, "profile")).over(tech_window)
        )
        .withColumn("steady", F.col("level") * F.col("profile"))
    )
    forecast_expr = (
        "greatest(coalesce((quick + steady) / 2, quick, steady), 0) as forecast_mb"
    )
    return estimates.filter(age_days < 0).selectExpr(
        "tech", "event_date", "actual_mb", forecast_expr
    )
