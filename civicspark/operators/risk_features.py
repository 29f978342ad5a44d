"""Risk model features (one row per day, borough and hour) and the train/evaluation split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    map_from_entries,
    month,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from civicspark import city, schemas
from civicspark.functions.choices import lookup
from civicspark.functions.numbers import stable_hash
from civicspark.functions.times import weekday

# Incident fact columns used by this module.
INCIDENT_COLUMNS = ("complaint_date", "complaint_hour", "borough", "law_category")

# Days at the start of the data whose longest trailing window would be incomplete.
WARM_UP_DAYS = 30

# If the features span at least this many days, the most recent days form the holdout set.
MIN_SPAN_FOR_TIME_SPLIT = 60
HOLDOUT_DAYS = 30
HASH_BUCKETS = 5

# Maps each trailing feature to (daily measure to sum, number of preceding days).
_TRAILING_WINDOWS = {
    "recent_7d_incidents": ("incidents", 7),
    "recent_14d_incidents": ("incidents", 14),
    "recent_30d_incidents": ("incidents", 30),
    "recent_14d_severity_score": ("severity", 14),
}
_CATEGORY_COUNTS = {f"{name.lower()}_count": name for name in city.LAW_CATEGORIES}
_HOURLY_COLUMNS = ("incident_count", "crime_pressure_score", *_CATEGORY_COUNTS)


def compute_hourly_severity(incidents: DataFrame) -> DataFrame:
    """Aggregate counts and total severity for each day, borough and hour that has incidents."""
    category = col("law_category")
    day = col("complaint_date").alias("feature_date")
    hour = col("complaint_hour").alias("hour")
    return incidents.groupBy(day, "borough", hour).agg(
        count("*").alias("incident_count"),
        F.sum(lookup(category, city.SEVERITY, default=1)).alias("crime_pressure_score"),
        *[
            count_if(category == value).alias(name)
            for name, value in _CATEGORY_COUNTS.items()
        ],
    )


def compute_trailing_history(incidents: DataFrame) -> DataFrame:
    """Compute trailing counts and severity per calendar day and borough, excluding that day."""
    return _aggregate_borough_days(incidents).select(
        "feature_date", "borough", *_TRAILING_WINDOWS
    )


def hourly_panel(incidents: DataFrame) -> DataFrame:
    """Build the incident-derived features for all 24 hours of each day after the warm-up period."""
    daily = _aggregate_borough_days(incidents).filter(
        datediff("feature_date", "first_day") >= WARM_UP_DAYS
    )
    all_hours = explode(sequence(lit(0).cast("long"), lit(23)))
    hourly = daily.repartition("feature_date", "borough").withColumn("hour", all_hours)
    hourly_metrics = try_element_at("hours", "hour")
    panel = hourly.select(
        "feature_date",
        "borough",
        "hour",
        weekday("feature_date").alias("day_of_week"),
        month("feature_date").cast("long").alias("month"),
        weekday("feature_date").isin(1, 7).alias("is_weekend"),
        *[zeroifnull(hourly_metrics[name]).alias(name) for name in _HOURLY_COLUMNS],
        *_TRAILING_WINDOWS,
    )
    return panel.withColumns(
        {
            "felony_share": try_divide("felony_count", "incident_count"),
            "misdemeanor_share": try_divide("misdemeanor_count", "incident_count"),
        }
    )


def risk_features(incidents: DataFrame, demographics: DataFrame) -> DataFrame:
    """Left join demographics onto the hourly panel, leaving nulls for unmatched boroughs."""
    panel = hourly_panel(incidents).join(demographics, "borough", "left")
    return panel.select(*schemas.RISK_FEATURES.names)


def with_holdout(features: DataFrame) -> DataFrame:
    """Add ``split_rule`` and ``is_eval``.

    A time-based split evaluates the model the way it is used. When the history is too short for
    that, a deterministic hash split holds out about 20% of the rows instead.
    """
    day = col("feature_date")
    date_bounds = features.select(
        struct(F.min(day).alias("first"), F.max(day).alias("last"))
    )
    use_time_split = datediff("span.last", "span.first") >= MIN_SPAN_FOR_TIME_SPLIT
    in_time_holdout = datediff("span.last", day) <= HOLDOUT_DAYS
    in_hash_holdout = (
        stable_hash(concat_ws("|", day, "borough", "hour")) % HASH_BUCKETS == 0
    )
    split_columns = {
        "split_rule": when(use_time_split, "time").otherwise("hash"),
        "is_eval": when(use_time_split, in_time_holdout).otherwise(in_hash_holdout),
    }
    return (
        features.withColumn("span", date_bounds.scalar())
        .withColumns(split_columns)
        .drop("span")
    )


def _aggregate_borough_days(incidents: DataFrame) -> DataFrame:
    """Return one row per borough and calendar day, with a sparse ``hours`` map and trailing sums.

    Each day with incidents is exploded to cover the missing dates after it, and a borough's first
    such day also covers those before it. This fills date gaps per borough without a join.
    """
    day = col("complaint_date")
    date_bounds = incidents.select(
        struct(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    )
    daily_totals = (
        compute_hourly_severity(incidents)
        .groupBy(col("feature_date").alias("busy_day"), "borough")
        .agg(
            F.sum("incident_count").alias("incidents"),
            F.sum("crime_pressure_score").alias("severity"),
            map_from_entries(
                collect_list(struct("hour", struct(*_HOURLY_COLUMNS)))
            ).alias("hours"),
        )
        .withColumn("span", date_bounds.scalar())
        .select("*", "span.*")
    )
    incident_day_window = Window.partitionBy("borough").orderBy("busy_day")
    fill_start = when(row_number().over(incident_day_window) == 1, col("first_day"))
    fill_end = date_sub(lead("busy_day").over(incident_day_window), 1)
    fill_dates = sequence(
        coalesce(fill_start, "busy_day"), coalesce(fill_end, "last_day")
    )
    has_incidents = col("feature_date") == col("busy_day")
    observed_metrics = {
        name: when(has_incidents, col(name))
        for name in ("incidents", "severity", "hours")
    }
    calendar = (
        daily_totals.withColumn("covered", fill_dates)
        .withColumn("feature_date", explode("covered"))
        .withColumns(observed_metrics)
    )
    calendar_window = Window.partitionBy("borough").orderBy("feature_date")
    return calendar.withColumns(
        {
            name: zeroifnull(
                F.sum(measure).over(calendar_window.rowsBetween(-num_days, -1))
            )
            for name, (measure, num_days) in _TRAILING_WINDOWS.items()
        }
    )
