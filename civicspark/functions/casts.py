"""Strict casts for source strings. Invalid values become null instead of raising or being coerced.

Spark's built-in casts also accept padding, ``NaN``, partial dates and time zone suffixes, so each
conversion validates the string format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, rint, when
from pyspark.sql.types import DataType, TimestampNTZType

from civicspark.schemas import DATE, DOUBLE, LONG, TIMESTAMP

_INTEGER = r"^[+-]?\d++\z"
_DECIMAL = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?\z"


def to_long(text: Column) -> Column:
    """Parse digits with an optional sign as a long."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def to_whole(text: Column) -> Column:
    """Parse an integer-valued number such as 7, 7.00 or 0.7e1 as a long."""
    number = text.try_cast("decimal(38, 19)")
    integer = when(
        text.rlike(_DECIMAL) & (number == floor(number)), number.try_cast("long")
    )
    return coalesce(to_long(text), integer)


def to_double(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def to_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds as a UTC timestamp."""
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp"))


def cast_from_string(text: Column, data_type: DataType) -> Column:
    """Cast a string column to the given type, using a strict parser where one exists."""
    parsers = {LONG: to_long, DOUBLE: to_double, TIMESTAMP: to_timestamp}
    return (
        parsers[data_type](text) if data_type in parsers else text.try_cast(data_type)
    )


def cast_lossless(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value to the target type, returning null if the cast would be lossy."""
    if source_type == target_type:
        return value
    if (source_type, target_type) == (DOUBLE, LONG):
        return when(value == rint(value), value.try_cast(LONG))
    if target_type == TIMESTAMP and source_type in (DATE, TimestampNTZType()):
        return value.cast(TIMESTAMP)
    return cast_from_string(value.cast("string"), target_type)
