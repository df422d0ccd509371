"""Transformations and validation for loading staged rows into target tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.functions.text import parse_decimal, parse_integer
from simledger.model import EVENTS, TableSpec
from simledger.primitives.ordering import add_row_numbers
from simledger.primitives.rows import all_not_null
from simledger.sources.conform import with_timestamps

AUDIT_COLUMNS = ("crtd_dttm", "upd_dttm")

# Sort order for assigning deterministic surrogate keys.
SURROGATE_KEY_ORDER = (
    "evt_us",
    "sid",
    "pid",
    "mb",
    "cc1",
    "cc2",
    "tech",
    "apn_nm",
    "src_nm",
    "ld_us",
)

# Parsers for the text feed's numeric fields, in the order in which parse errors are reported.
TEXT_PARSERS = {
    "evt_dttm": parse_integer,
    "mb": parse_decimal,
    "ld_dttm": parse_integer,
}


def add_audit_columns(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add any missing audit columns, set to the load time. Existing nulls are not filled."""
    timestamp = clock.load_timestamp(load_time)
    return df.withColumns(
        {name: timestamp for name in AUDIT_COLUMNS if name not in df.columns}
    )


def add_event_ids(events: DataFrame, last_id: int = 0) -> DataFrame:
    """Add a unique ``event_id`` greater than ``last_id``. Avoids a shuffle but may leave gaps."""
    return events.withColumn("event_id", F.monotonically_increasing_id() + last_id + 1)


def add_sequential_event_ids(events: DataFrame, start_id: int = 1) -> DataFrame:
    """Add a gapless ``event_id`` ordered by row content, so a rebuild produces the same keys."""
    sort_order = [F.asc_nulls_last(name) for name in SURROGATE_KEY_ORDER]
    numbered = add_row_numbers(
        events.select(*SURROGATE_KEY_ORDER), sort_order, "event_id", start_id
    )
    timestamped = with_timestamps(numbered, "evt_dttm", "ld_dttm")
    return timestamped.select("event_id", *EVENTS.delivered_columns)


def find_incomplete_rows(
    df: DataFrame, spec: TableSpec, required_cols: Sequence[str]
) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in ``missing``."""
    missing = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in required_cols)
    )
    return df.filter(~all_not_null(*required_cols)).select(
        *spec.delivered_columns, missing.alias("missing")
    )


def delivery_number(loaded_at: Column, cutoffs: Sequence[datetime]) -> Column:
    """Return the delivery number: 1 before the first cutoff, 2 before the second, and so on.

    Rows with a null load time are assigned to the last delivery.
    """
    number = F.lit(len(cutoffs) + 1)
    for cutoff in cutoffs:
        number -= F.when(loaded_at < clock.python_time_to_micros(cutoff), 1).otherwise(
            0
        )
    return number


def summarize_deliveries(events: DataFrame) -> DataFrame:
    """Return the row count, volume, exact distinct id count and id range per ``delivery``.

    Distinct ids are counted with 64-bit bitmaps, so a task holds one entry per 64 consecutive ids.
    """
    bitmaps = events.groupBy("delivery", F.shiftright("event_id", 6)).agg(
        F.count("*").alias("rows"),
        F.sum("mb").alias("mb"),
        F.bit_or(F.expr("shiftleft(1L, int(event_id & 63))")).alias("bits"),
        F.min("event_id").alias("first"),
        F.max("event_id").alias("last"),
    )
    return bitmaps.groupBy("delivery").agg(
        F.sum("rows").alias("row_count"),
        F.sum("mb").alias("total_mb"),
        F.sum(F.bit_count("bits")).alias("distinct_ids"),
        F.min("first").alias("first_id"),
        F.max("last").alias("last_id"),
    )


def first_invalid_field() -> Column:
    """Return the name of the first non-null field that fails to parse, or null for a valid row."""
    parse_errors = (
        F.when(F.isnotnull(name) & parse(F.col(name)).isNull(), name)
        for name, parse in TEXT_PARSERS.items()
    )
    return F.coalesce(*parse_errors)


def parse_text_events(raw_events: DataFrame) -> DataFrame:
    """Parse the text feed's timestamps and volume. Unparseable values become null."""
    parsed = raw_events.withColumns(
        {name: parse(F.col(name)) for name, parse in TEXT_PARSERS.items()}
    )
    return parsed.withColumns(
        {
            name: clock.to_timestamp(clock.ns_to_micros(name))
            for name in ("evt_dttm", "ld_dttm")
        }
    )


def validate_deliveries(raw_events: DataFrame) -> DataFrame:
    """Return the text feed's row count, invalid row count and load status per ``src_nm``."""
    counts = raw_events.groupBy("src_nm").agg(
        F.count("*").alias("input_rows"),
        F.count(first_invalid_field()).alias("bad_rows"),
    )
    return counts.withColumn(
        "status", F.when(F.col("bad_rows") == 0, "loaded").otherwise("failed")
    )
