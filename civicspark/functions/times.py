"""Date and time helpers for feed timestamps. Days and hours are UTC (see ``session.configure``)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    dayofweek,
    get,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    timestamp_diff,
    timestamp_seconds,
    to_date,
    transform,
    upper,
    when,
)

from civicspark.functions.casts import to_long
from civicspark.functions.choices import lookup

_TIME_OF_DAY_PATTERN = r"^(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"

# Valid range of epoch seconds, from the start of year 1 to the end of year 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

# RFC 2822 month and time zone abbreviations.
_MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()
_ZONE_OFFSETS = {
    "UT": "+0000",
    "UTC": "+0000",
    "GMT": "+0000",
    "Z": "+0000",
    "AST": "-0400",
    "ADT": "-0300",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}
_FEED_DATE_PATTERN = (
    r"^\s*(?:(?:MON|TUE|WED|THU|FRI|SAT|SUN)\s*,?\s*)?"
    rf"(\d\d?)\s+({'|'.join(_MONTHS)})\s+(\d{{4}}|\d\d)\s+(\d\d?):(\d\d)(?::(\d\d))?\s+"
    rf"([+-](?:[01]\d|2[0-3])[0-5]\d|{'|'.join(_ZONE_OFFSETS)})\s*(?:\([^()]*\)\s*)?\z"
)


def timestamp_literal(value: date) -> Column:
    """Create a timestamp literal. Dates map to midnight, and naive datetimes are treated as UTC."""
    return lit(value.isoformat()).cast("timestamp")


def combine_date_and_time(day: Column, time_of_day: Column) -> Column:
    """Combine a date with an ``H:M:S`` string, falling back to midnight for an invalid time."""
    valid_time = when(time_of_day.rlike(_TIME_OF_DAY_PATTERN), time_of_day).otherwise(
        "0:0:0"
    )
    return concat(to_date(day).cast("string"), lit(" "), valid_time).cast("timestamp")


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Return the number of hours from ``start`` to ``end``, truncated toward zero."""
    return timestamp_diff("HOUR", start, end)


def weekday(day: Column | str) -> Column:
    """Return the day of the week, from 1 for Sunday to 7 for Saturday."""
    return dayofweek(day).cast("long")


def from_epoch_seconds(text: Column) -> Column:
    """Parse integer epoch seconds as a timestamp, or null if invalid or outside years 1 to 9999."""
    seconds = to_long(text)
    return when(seconds.between(*_EPOCH_RANGE), timestamp_seconds(seconds))


def iso_feed_date(text: Column) -> Column:
    """An RFC 2822 date rewritten like ``2025-03-04T14:05:00-05:00``, in its own offset.

    Other text stays as it is, since a reader may still make sense of it. Empty text gives null.
    """
    matches = regexp_extract_all(upper(text), lit(_FEED_DATE_PATTERN), 0)
    parts = transform(
        matches,
        lambda m: split(
            regexp_replace(m, _FEED_DATE_PATTERN, "$1 $2 $3 $4 $5 $6 $7"), " "
        ),
    )
    return coalesce(
        get(transform(parts, _format_iso_timestamp), 0), nullif(text, lit(""))
    )


def _format_iso_timestamp(parts: Column) -> Column:
    day, month, year, hour, minute, second, zone = (parts[index] for index in range(7))
    century = when(length(year) == 4, "").when(year < "50", "20").otherwise("19")
    local_time = concat(
        century,
        year,
        lookup(
            month,
            {name: f"-{number:02}-" for number, name in enumerate(_MONTHS, start=1)},
        ),
        lpad(day, 2, "0"),
        lit("T"),
        concat_ws(":", *[lpad(part, 2, "0") for part in (hour, minute, second)]),
    )
    offset = coalesce(lookup(zone, _ZONE_OFFSETS | {"-0000": "+0000"}), zone)
    return when(
        local_time.try_cast("timestamp_ntz").isNotNull(),
        concat(local_time, substring(offset, 1, 3), lit(":"), substring(offset, 4, 2)),
    )
