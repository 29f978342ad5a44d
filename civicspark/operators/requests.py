"""Clean raw service requests into the request fact and street signal tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    date_sub,
    isnull,
    lit,
    struct,
    to_date,
    unix_micros,
    upper,
)

from civicspark import schemas
from civicspark.functions.choices import first_match, lookup
from civicspark.functions.text import contains_any, normalize_label
from civicspark.functions.times import elapsed_hours, timestamp_literal
from civicspark.operators.lookups import KeySet
from civicspark.operators.relational import (
    get_column_prefix,
    conform_to_schema,
    deduplicate_by_key,
    deduplicate_and_partition_by_day,
)
from civicspark.session import materialize


@dataclass(frozen=True)
class SignalRule:
    """Maps request types to a category by substring (``fragments``) or exact match (``names``)."""

    category: str
    weight: float
    fragments: tuple[str, ...] = ()
    names: tuple[str, ...] = ()


# Street signal categories and their weights. The first matching rule applies.
SIGNAL_RULES = (
    SignalRule("noise", 1.35, fragments=("NOISE",)),
    SignalRule(
        "parking",
        1.1,
        names=("ILLEGAL PARKING", "BLOCKED DRIVEWAY", "DERELICT VEHICLE"),
    ),
    SignalRule(
        "lights_and_signals", 1.25, fragments=("STREET LIGHT", "TRAFFIC SIGNAL")
    ),
    SignalRule(
        "grime", 1.0, names=("DIRTY CONDITION", "UNSANITARY CONDITION", "RODENT")
    ),
    SignalRule("street_condition", 1.05, fragments=("STREET CONDITION", "SIDEWALK")),
    SignalRule("public_space", 1.2, fragments=("HOMELESS",)),
)

# Placeholder values for a missing borough, and the terminal request statuses.
PLACEHOLDER_BOROUGHS = ("UNKNOWN", "UNSPECIFIED", "N/A", "(NULL)", "NULL")
FINISHED_STATUSES = ("CLOSED", "CANCELLED")

# Maps each derived column to the raw column it needs in addition to the key and creation time.
_SOURCE_COLUMNS = {
    "bin": "unique_key",
    "complaint_created_date": "created_date",
    "signal_date": "created_date",
    "created_ts": "created_date",
    "closed_ts": "closed_date",
    "resolution_hours": "closed_date",
    "age_hours": "closed_date",
    "signal_category": "complaint_type",
    "signal_weight": "complaint_type",
    "is_open": "status",
}

# Values in this column can be several kilobytes, and no report uses it.
_LONG_TEXT_COLUMN = "resolution_description"


def stage_requests(raw: DataFrame) -> DataFrame:
    """Select the raw columns for each request's type, timing and location, without cleaning.

    The source has no building number, so ``bin`` is null here and in the fact table.
    """
    return raw.select(
        "unique_key",
        "created_date",
        "closed_date",
        "agency",
        "agency_name",
        "complaint_type",
        "descriptor",
        "incident_zip",
        "incident_address",
        "borough",
        "bbl",
        lit(None).cast("string").alias("bin"),
        "latitude",
        "longitude",
    )


def request_fact(
    raw: DataFrame, columns: Sequence[str] | None = None, by_day: bool = False
) -> DataFrame:
    """Clean and deduplicate requests, keeping the most recently created record per key.

    Ties go to the record with the greatest column values. Pass ``columns`` to get the same rows
    at lower cost when only some are needed. Set ``by_day`` to repartition the output for a
    date-partitioned write.
    """
    deduplicate = (
        _deduplicate_with_column_pruning
        if columns and not by_day
        else partial(_deduplicate_requests, by_day=by_day)
    )
    columns = columns or schemas.REQUEST_FACT.names
    cleaned_columns = {
        "complaint_created_date": to_date("created_date"),
        "created_ts": col("created_date"),
        "closed_ts": col("closed_date"),
        "agency": normalize_label("agency"),
        "complaint_type": normalize_label("complaint_type"),
        "borough": normalize_label("borough", if_null="UNKNOWN"),
        "bin": lit(None).cast("string"),
        "resolution_hours": elapsed_hours("created_date", "closed_date"),
    }
    return deduplicate(raw, columns).withColumns(cleaned_columns).select(*columns)


def street_signals(
    raw: DataFrame,
    now: datetime,
    columns: Sequence[str] | None = None,
    rules: Sequence[SignalRule] = SIGNAL_RULES,
    by_day: bool = False,
) -> DataFrame:
    """Return requests matching a signal rule, with their category, weight, age and open status.

    Non-signal records are filtered out before deduplication, so a request remains a signal even
    if a later record has no borough. The age of an open request is measured up to ``now``. Set
    ``by_day`` to repartition the output for a date-partitioned write.
    """
    columns = columns or schemas.STREET_SIGNALS.names
    cleaned_columns = {
        "signal_date": to_date("created_date"),
        "created_ts": col("created_date"),
        "closed_ts": col("closed_date"),
        "borough": normalize_label("borough"),
        "complaint_type": normalize_label("complaint_type"),
        "descriptor": normalize_label("descriptor", if_null=""),
        "status": normalize_label("status", if_null="UNKNOWN"),
    }
    complaint_type = col("complaint_type")
    category = first_match(
        (
            contains_any(complaint_type, rule.fragments)
            | complaint_type.isin(*rule.names),
            rule.category,
        )
        for rule in rules
    )
    weights = {rule.category: rule.weight for rule in rules}
    return (
        _deduplicate_requests(raw.filter(_is_signal(rules)), columns, by_day)
        .withColumns(cleaned_columns)
        .transform(with_age, timestamp_literal(now))
        .withColumn("signal_category", category)
        .withColumn("signal_weight", lookup("signal_category", weights))
        .withColumn("is_open", ~col("status").isin(*FINISHED_STATUSES))
        .select(*columns)
    )


def with_age(signals: DataFrame, now: Column) -> DataFrame:
    """Set ``age_hours`` to the whole hours from creation to closure, or to ``now`` if not closed."""
    age = elapsed_hours("created_ts", coalesce("closed_ts", now))
    return signals.withColumn("age_hours", age)


def filter_by_matching_keys(raw: DataFrame, condition: Column) -> DataFrame:
    """Return all raw records for keys that have at least one record matching ``condition``.

    No other request can match after cleaning, so a lookup only needs to clean these records.
    """
    keys = materialize(raw.filter(condition).select("unique_key").distinct())
    return KeySet(keys, "unique_key").rows_of(raw, "unique_key")


def filter_created_since(raw: DataFrame, start_date: date | Column) -> DataFrame:
    """Return the raw records created on or after ``start_date``.

    Deduplication keeps the latest record, so this lower bound can be pushed down ahead of
    cleaning without changing the result. An upper bound can't be pushed down in the same way.
    """
    start_ts = (
        timestamp_literal(start_date)
        if isinstance(start_date, date)
        else start_date.cast("timestamp")
    )
    return raw.filter(col("created_date") >= start_ts)


def filter_latest_signal_days(
    raw: DataFrame, num_days: int, rules: Sequence[SignalRule] = SIGNAL_RULES
) -> DataFrame:
    """Return the raw records needed to build the latest ``num_days`` days of street signals."""
    latest_date = to_date(F.max("created_date"))
    start_date_df = raw.filter(_is_signal(rules)).select(
        date_sub(latest_date, num_days - 1)
    )
    return filter_created_since(raw, start_date_df.scalar())


def _is_signal(rules: Sequence[SignalRule]) -> Column:
    # Filters re-evaluate subexpressions, so trim only for exact matches; substrings don't need it.
    substrings = [substring for rule in rules for substring in rule.fragments]
    exact_names = [name for rule in rules for name in rule.names]
    has_substring = contains_any(upper("complaint_type"), substrings)
    return (
        col("created_date").isNotNull()
        & (has_substring | normalize_label("complaint_type").isin(exact_names))
        & ~normalize_label("borough").isin(*PLACEHOLDER_BOROUGHS)
    )


def _deduplicate_requests(
    raw: DataFrame, columns: Sequence[str], by_day: bool = False
) -> DataFrame:
    if by_day:
        return deduplicate_and_partition_by_day(
            raw, ["unique_key"], _tie_break_columns(columns), "created_date"
        )
    return deduplicate_by_key(raw, ["unique_key"], _tie_break_columns(columns))


def _deduplicate_with_column_pruning(
    raw: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``_deduplicate_requests``, but allow unneeded raw columns to be null.

    The full tie-break would shuffle the long text column, so it only runs for the few keys whose
    latest records conflict on a required column. The rest are resolved from the required columns.
    """
    if _LONG_TEXT_COLUMN not in _tie_break_columns(columns):
        return _deduplicate_requests(raw, columns)
    key, created_col, *value_cols = _required_raw_columns(columns)
    latest_first = isnull(created_col), bitwise_not(unix_micros(created_col))
    latest_max = F.max(struct(created_col, *value_cols))
    latest_min = F.min(struct(*latest_first, *value_cols))
    values_match = reduce(
        and_, (latest_max[name].eqNullSafe(latest_min[name]) for name in value_cols)
    )
    candidates = materialize(
        raw.groupBy(key).agg(latest_max.alias("copy"), values_match.alias("agreed"))
    )
    conflicting = KeySet(candidates.filter(~col("agreed")), key).rows_of(
        raw, key, pruned=False
    )
    resolved = _deduplicate_requests(conflicting, columns).select(
        key, created_col, *value_cols
    )
    non_conflicting = candidates.filter("agreed").select(key, "copy.*")
    return conform_to_schema(non_conflicting.union(resolved), schemas.RAW_REQUESTS)


def _required_raw_columns(columns: Sequence[str]) -> list[str]:
    source_columns = [_SOURCE_COLUMNS.get(name, name) for name in columns]
    return list(dict.fromkeys(["unique_key", "created_date", *source_columns]))


def _tie_break_columns(columns: Sequence[str]) -> list[str]:
    return get_column_prefix(schemas.RAW_REQUESTS.names, _required_raw_columns(columns))
