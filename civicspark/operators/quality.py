"""Data quality checks: not-null columns, unique keys, date ranges and date gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
)
from pyspark.sql.types import MapType

from civicspark.functions.numbers import total
from civicspark.operators.relational import union_by_name
from civicspark.schemas import DATE, LONG, TEXT, columns

# The columns that must not be null in each output table.
REQUIRED_COLUMNS = {
    "request_fact": ("unique_key", "complaint_created_date"),
    "street_signals": ("unique_key", "signal_date", "signal_category"),
    "clean_alerts": ("alert_id", "snapshot_date", "borough_hint"),
    "area_index": ("borough", "area_score"),
    "incident_fact": ("complaint_id", "complaint_date"),
    "clean_census": ("tract_geoid",),
    "clean_crosswalk": ("tract_geoid", "nta_code"),
    "neighborhood_demographics": ("nta_code",),
    "risk_features": ("feature_date", "borough", "hour", "crime_pressure_score"),
}

# The column that must be unique in each table.
UNIQUE_KEYS = {
    "request_fact": "unique_key",
    "street_signals": "unique_key",
    "incident_fact": "complaint_id",
    "area_index": "borough",
    "clean_census": "tract_geoid",
    "clean_crosswalk": "tract_geoid",
    "neighborhood_demographics": "nta_code",
}

# Candidate date columns for output tables, in order of precedence.
DAY_COLUMNS = (
    "complaint_created_date",
    "complaint_date",
    "signal_date",
    "snapshot_date",
    "feature_date",
)

PROFILE_SCHEMA = columns(
    table_name=TEXT,
    row_count=LONG,
    first_day=DATE,
    last_day=DATE,
    null_rows=MapType(TEXT, LONG),
    key_column=TEXT,
    keyed_rows=LONG,
    duplicate_keys=LONG,
    duplicate_rows=LONG,
)


def profile(
    table_name: str,
    df: DataFrame,
    required_cols: Sequence[str] = (),
    key: str | None = None,
    date_col: str | None = None,
) -> DataFrame:
    """Profile a table in a single pass and return one summary row.

    The row holds the row count, the min and max of ``date_col``, null counts for ``required_cols``
    and duplicate counts for ``key``. Only ``key`` adds a shuffle, and only of partial aggregates.
    """
    date_expr = col(date_col) if date_col else lit(None).cast("date")
    group_stats = df.groupBy(*[key] if key else []).agg(
        count("*").alias("rows"),
        F.min(date_expr).alias("first_day"),
        F.max(date_expr).alias("last_day"),
        *[
            count_if(col(column).isNull()).alias(f"null_{column}")
            for column in required_cols
        ],
    )
    has_key = col(key).isNotNull() if key else lit(False)
    is_duplicate = has_key & (col("rows") > 1)
    null_counts = [
        expr
        for column in required_cols
        for expr in (lit(column), total(f"null_{column}"))
    ]
    return group_stats.select(
        lit(table_name).alias("table_name"),
        total("rows").alias("row_count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        create_map(*null_counts).cast("map<string, bigint>").alias("null_rows"),
        lit(key).cast("string").alias("key_column"),
        total("rows", where=has_key).alias("keyed_rows"),
        count_if(is_duplicate).alias("duplicate_keys"),
        total("rows", where=is_duplicate).alias("duplicate_rows"),
    )


def profile_with_checks(table_name: str, df: DataFrame) -> DataFrame:
    """Run ``profile`` on an output table with all checks configured for ``table_name``."""
    date_col = next((column for column in DAY_COLUMNS if column in df.columns), None)
    return profile(
        table_name,
        df,
        REQUIRED_COLUMNS.get(table_name, ()),
        UNIQUE_KEYS.get(table_name),
        date_col,
    )


def get_not_null_results(profiles: DataFrame) -> DataFrame:
    """Return one not-null check result per required column of the profiled tables."""
    null_counts = explode("null_rows").alias("column_name", "nulls")
    return profiles.select("table_name", "row_count", null_counts).select(
        "table_name",
        "column_name",
        col("row_count").alias("checked_rows"),
        col("nulls").alias("null_rows"),
        (col("nulls") == 0).alias("passed"),
    )


def get_uniqueness_results(profiles: DataFrame) -> DataFrame:
    """Return one uniqueness check result per profiled key column. Null keys are ignored."""
    return profiles.filter(col("key_column").isNotNull()).select(
        "table_name",
        col("key_column").alias("column_name"),
        col("keyed_rows").alias("checked_rows"),
        "duplicate_keys",
        "duplicate_rows",
        (col("duplicate_keys") == 0).alias("passed"),
    )


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the not-null checks configured for the given output tables."""
    names = [name for name in REQUIRED_COLUMNS if name in tables]
    return get_not_null_results(
        union_by_name(profile(n, tables[n], REQUIRED_COLUMNS[n]) for n in names)
    )


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the uniqueness checks configured for the given output tables."""
    names = [name for name in UNIQUE_KEYS if name in tables]
    return get_uniqueness_results(
        union_by_name(profile(n, tables[n], key=UNIQUE_KEYS[n]) for n in names)
    )


def get_data_range(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row with the table's minimum date, maximum date and row count."""
    return df.select(
        F.min(date_col).alias("min_day"),
        F.max(date_col).alias("max_day"),
        count("*").alias("row_count"),
    )


def missing_days(table_dates: DataFrame, through: date) -> DataFrame:
    """Find ranges of missing dates from each table's first date up to ``through``.

    ``table_dates`` must have ``table_name`` and ``day`` columns. A trailing gap means the table
    is stale; any other gap needs a backfill.
    """
    days = (
        table_dates.filter(col("day") <= through).select("table_name", "day").distinct()
    )
    next_day = lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    candidate_gaps = days.select(
        "table_name",
        date_add("day", 1).alias("gap_start"),
        coalesce(date_sub(next_day, 1), lit(through)).alias("gap_end"),
    )
    return candidate_gaps.filter(col("gap_start") <= col("gap_end")).select(
        "*",
        (datediff("gap_end", "gap_start") + 1).cast("long").alias("missing_days"),
        (col("gap_end") == through).alias("is_trailing"),
    )
