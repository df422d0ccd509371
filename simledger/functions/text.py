"""ID normalization, strict parsing of numeric strings, and chart label formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType

# The patterns end in \z because $ would also accept a trailing line break.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_WHOLE_NUMBER = r"^([0-9]+)(\.0+)?\z"


def cast_id_to_string(value: Column, data_type: DataType) -> Column:
    """Cast an ID to a string so join keys match across feeds that use different types.

    A float would render as '1001.0' and fail to join, so it is cast to an integer first, and
    non-integral values raise an error. Strings are unchanged, including leading zeros.
    """
    if not isinstance(data_type, FractionalType):
        return value.cast("string")
    int_id = value.try_cast("decimal(38, 0)")
    message = F.concat(F.lit("id is not a whole number: "), value.cast("string"))
    return F.when(int_id.eqNullSafe(value), int_id.cast("string")).otherwise(
        F.raise_error(message)
    )


def canonical_id(text: Column) -> Column:
    """Normalize an ID by stripping surrounding spaces, leading zeros and a trailing '.0'.

    Return null if the text is not an unsigned whole number.
    """
    digits = F.regexp_extract(F.trim(text), _WHOLE_NUMBER, 1)
    return F.nullif(F.regexp_replace(digits, r"^0+(?=[0-9])", ""), F.lit(""))


def parse_integer(text: Column) -> Column:
    """Trim spaces and parse ASCII digits as a signed 64-bit integer, or return null if invalid."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER), trimmed.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Trim spaces and parse an ASCII decimal as a finite double, or return null if invalid."""
    trimmed = F.trim(text)
    number = trimmed.try_cast("double")
    return F.when(trimmed.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def format_date(day: Column) -> Column:
    """Format a date as an ISO string, e.g. 2024-01-31."""
    return day.cast("string")


def thousands_label(number: Column) -> Column:
    """Format a number as an integer with thousands separators, e.g. 12,346.

    Rounds half to even and is locale-independent.
    """
    return F.format_number(number, 0)
