"""Conform raw records to the model's column names and types.

A *conformed* DataFrame has a table's typed columns, plus an epoch-microsecond column for each
timestamp: ``evt_us`` for ``evt_dttm``, ``start_us`` for ``start_ts``. Operators group and compare
on the microsecond columns, which is much cheaper than timestamp arithmetic, and return the
timestamps. Spark prunes whichever column a job does not use.
"""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from simledger.functions import clock
from simledger.functions.text import cast_id_to_string
from simledger.model import SPARK_TYPES, Field, FieldKind, TableSpec

_LONG_MAX = 2**63 - 1


def micros_column_name(timestamp_col: str) -> str:
    """Return the name of the epoch-microsecond column for a timestamp column."""
    return f"{timestamp_col.rpartition('_')[0]}_us"


def select_fields(raw_df: DataFrame, names: list[str]) -> DataFrame:
    """Select the named columns, raising ``ValueError`` if any are missing."""
    missing = [name for name in names if name not in raw_df.columns]
    if missing:
        raise ValueError(
            f"the feed lacks {', '.join(missing)}; it has {', '.join(raw_df.columns)}"
        )
    return raw_df.select(*names)


def conform(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename and cast a feed's columns. No rows are dropped; an invalid cast raises an error."""
    selected_df = select_fields(raw_df, [field.raw_name for field in spec.delivered])
    return selected_df.select(
        *_build_conversions(spec, tuple(field.dataType for field in selected_df.schema))
    )


def with_micros_columns(df: DataFrame) -> DataFrame:
    """Conform already typed data, such as a stored table, by adding epoch-microsecond columns."""
    timestamp_cols = [
        f.name for f in df.schema if isinstance(f.dataType, TimestampNTZType)
    ]
    return df.withColumns(
        {micros_column_name(name): clock.to_micros(name) for name in timestamp_cols}
    )


def with_timestamps(df: DataFrame, *names: str) -> DataFrame:
    """Derive the named timestamp columns from their epoch-microsecond columns."""
    return df.withColumns(
        {name: clock.to_timestamp(micros_column_name(name)) for name in names}
    )


def filter_raw_between(
    raw_df: DataFrame, time_col: str, start: datetime, end: datetime
) -> DataFrame:
    """Filter raw rows to an inclusive time range.

    The bounds are converted instead of the column, to allow Parquet predicate pushdown.
    """
    start_us = clock.python_time_to_micros(start)
    end_us = clock.python_time_to_micros(end)
    raw_type = raw_df.schema[time_col].dataType
    if (
        not isinstance(raw_type, LongType)
        or max(abs(start_us), abs(end_us)) >= _LONG_MAX // 1000
    ):
        return raw_df.filter(
            _to_epoch_micros(time_col, raw_type).between(start_us, end_us)
        )
    return raw_df.filter(F.col(time_col).between(start_us * 1000, end_us * 1000 + 999))


@cache
def _build_conversions(
    spec: TableSpec, raw_types: tuple[DataType, ...]
) -> tuple[Column, ...]:
    typed_cols, micros_cols = [], []
    for field, raw_type in zip(spec.delivered, raw_types):
        if field.kind is FieldKind.TIMESTAMP:
            epoch_us = _to_epoch_micros(field.raw_name, raw_type)
            typed_cols.append(clock.to_timestamp(epoch_us).alias(field.name))
            micros_cols.append(epoch_us.alias(micros_column_name(field.name)))
        else:
            typed_cols.append(_convert_field(field, raw_type).alias(field.name))
    return *typed_cols, *micros_cols


def _to_epoch_micros(time_col: str, raw_type: DataType) -> Column:
    """Convert a raw time column to epoch microseconds. Numbers are read as epoch nanoseconds."""
    if isinstance(raw_type, TimestampType):
        return F.unix_micros(time_col)
    if isinstance(raw_type, TimestampNTZType):
        return clock.to_micros(time_col)
    if isinstance(raw_type, DateType):
        return clock.start_of_day_micros(time_col)
    return clock.ns_to_micros(F.col(time_col).cast("long"))


def _convert_field(field: Field, raw_type: DataType) -> Column:
    if field.kind is FieldKind.DATE:
        return clock.utc_date(_to_epoch_micros(field.raw_name, raw_type))
    if field.kind is FieldKind.ID:
        return cast_id_to_string(F.col(field.raw_name), raw_type)
    return F.col(field.raw_name).cast(SPARK_TYPES[field.kind])
