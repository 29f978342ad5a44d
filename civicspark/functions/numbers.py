"""Rounding, clamping, deterministic hashing and numeric aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    floor,
    lit,
    md5,
    rint,
    substring,
    try_divide,
    when,
)


def half_up(value: Column) -> Column:
    """Round to the nearest integer, with ties toward positive infinity."""
    return floor(value + 0.5)


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimal places, with ties away from zero.

    Floating-point error can put an exact tie just below the midpoint, so round that off first.
    """
    return F.round(F.round(value, 11), 2)


def half_even(value: Column) -> Column:
    """Round to the nearest integer, with ties to even (banker's rounding)."""
    return rint(value).cast("long")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls unlike ``least`` and ``greatest``."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def clamp_upper(value: Column, high: float) -> Column:
    """Cap the value at ``high``, preserving nulls."""
    return when(value > high, high).otherwise(value)


def stable_hash(text: Column | str) -> Column:
    """Return the first 60 bits of the MD5 digest, stable across engines, versions and runs."""
    return conv(substring(md5(text), 1, 15), 16, 10).cast("long")


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate to a weighted mean, or null if the weights sum to 0.

    A row with a null value still contributes its weight to the denominator.
    """
    return try_divide(F.sum(value * weight), F.sum(weight))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the value over rows matching ``where``, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))
