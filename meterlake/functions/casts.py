"""Safe casts that return null for invalid values, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim, when
from pyspark.sql.types import DataType, StringType

# Spark's casts also accept strings such as '1d', 'inf' or '2023', which here indicate meter faults.
_NUMBER_PATTERN = r"\A(NaN|[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?)\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]"
    r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"
)

INT_LIMIT = 2**31


def _parse(text: Column, pattern: str, target_type: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(pattern), trimmed.try_cast(target_type))


def parse_number(text: Column) -> Column:
    """Parse ``NaN`` or an ASCII decimal (optional sign, point and exponent) as a double."""
    return _parse(text, _NUMBER_PATTERN, "double")


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` as a timestamp, with a space or ``T`` separator."""
    return _parse(text, _TIMESTAMP_PATTERN, "timestamp")


def to_int(value: Column) -> Column:
    """Truncate toward zero, returning null for NaN and values outside the 32-bit integer range."""
    # try_cast alone gives the same result, but creates an exception for every invalid row.
    return when((value > -INT_LIMIT - 1) & (value < INT_LIMIT), value.try_cast("int"))


def convert(value: Column, source_type: DataType, target_type: str) -> Column:
    """Cast ``value`` from ``source_type`` to a numeric or timestamp type."""
    if source_type.simpleString() == target_type:
        return value
    if isinstance(source_type, StringType):
        value = (
            parse_timestamp(value)
            if target_type == "timestamp"
            else parse_number(value)
        )
    return to_int(value) if target_type == "int" else value.try_cast(target_type)
