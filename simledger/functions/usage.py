"""Usage event expressions shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from simledger.functions import clock

# The network technologies, oldest first.
LEGACY_TECHS = ("2g", "3g")
TECHS = (*LEGACY_TECHS, "4g", "5g")


def lowercase_tech() -> Column:
    """Lowercase ``tech`` without trimming, so ' 3g' remains a distinct value."""
    return F.lower("tech")


def mb_or_zero() -> Column:
    """Return ``mb`` with null and NaN replaced by 0, as used in charts."""
    return F.nanvl(F.coalesce("mb", F.lit(0.0)), F.lit(0.0))


def is_night_event() -> Column:
    """Return whether the event occurred before 06:00 UTC."""
    return clock.utc_hour("evt_us") < 6


def usage_aggregates() -> tuple[Column, Column]:
    """Return the ``event_count`` and ``total_mb`` aggregate expressions."""
    return F.count("*").alias("event_count"), F.sum("mb").alias("total_mb")
