"""Epoch and calendar arithmetic in UTC.

All arithmetic uses integer epoch microseconds. Spark's ``/`` casts to double and loses microsecond
precision, and ``timestampdiff`` and ``date_trunc`` depend on the session time zone.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

# Sentinels for an unbounded start or end, outside the range of any real timestamp.
MIN_EPOCH_MICROS = -(2**62)
MAX_EPOCH_MICROS = 2**62

# Exclusive magnitude limits for inferring an epoch's unit. Anything else is treated as nanoseconds.
UNIT_LIMITS = {"s": 10**11, "ms": 10**14, "us": 10**17}
UNIT_MICROS = {"s": SECOND, "ms": 1000, "us": 1}

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def python_time_to_micros(value: datetime | date | timedelta) -> int:
    """Convert a timedelta to microseconds, or a date or datetime to epoch microseconds.

    Dates and naive datetimes are treated as UTC.
    """
    if not isinstance(value, timedelta):
        dt = value if isinstance(value, datetime) else datetime.combine(value, time())
        value = dt.replace(tzinfo=dt.tzinfo or UTC) - datetime(1970, 1, 1, tzinfo=UTC)
    return value // timedelta(microseconds=1)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide exactly by a positive integer. Negative values also round down."""
    value = _to_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def ns_to_micros(nanos: Column | str) -> Column:
    return floor_div(nanos, 1000)


def to_timestamp(epoch_micros: Column | str) -> Column:
    """Convert epoch microseconds to a UTC ``timestamp_ntz``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * _to_column(epoch_micros)


def to_end_timestamp(epoch_micros: Column | str) -> Column:
    """Convert an interval's end to a timestamp, or null if the interval is open-ended."""
    return to_timestamp(F.nullif(_to_column(epoch_micros), F.lit(MAX_EPOCH_MICROS)))


def to_micros(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch microseconds."""
    return F.call_function(
        "div", _to_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )


def to_epoch_day(epoch_micros: Column | str) -> Column:
    """Convert epoch microseconds to days since 1970-01-01 in UTC."""
    return floor_div(epoch_micros, DAY).cast("int")


def utc_date(epoch_micros: Column | str) -> Column:
    return F.date_from_unix_date(to_epoch_day(epoch_micros))


def utc_month(epoch_micros: Column | str) -> Column:
    """Return the first day of the UTC month containing the given time."""
    return F.trunc(utc_date(epoch_micros), "month")


def utc_hour(epoch_micros: Column | str) -> Column:
    return F.pmod(floor_div(epoch_micros, HOUR), F.lit(24))


def start_of_day_micros(day: Column | str) -> Column:
    """Return midnight UTC on the given date as epoch microseconds."""
    return F.unix_date(_to_column(day)).cast("long") * DAY


def utc_now() -> datetime:
    return datetime.now(UTC)


def load_timestamp(load_time: datetime | None = None) -> Column:
    """Return a constant audit timestamp for all rows in a load, defaulting to the current time."""
    return to_timestamp(F.lit(python_time_to_micros(load_time or utc_now())))


def epoch_unit(epoch: Column | str) -> Column:
    """Infer an epoch value's unit from its magnitude, returning 'null' for null input.

    Dates close to 1970 are misclassified.
    """
    epoch = _to_column(epoch)
    unit = F.when(epoch.isNull(), "null")
    for name, limit in UNIT_LIMITS.items():
        unit = unit.when((epoch > -limit) & (epoch < limit), name)
    return unit.otherwise("ns")
