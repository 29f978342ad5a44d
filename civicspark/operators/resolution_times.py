"""Feature table and reports for the request resolution time model."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, when

from civicspark.functions.times import weekday
from civicspark.operators.relational import count_by, rank_rows

# Request fact columns used by this module.
REQUEST_COLUMNS = (
    "unique_key",
    "complaint_created_date",
    "borough",
    "complaint_type",
    "agency",
    "resolution_hours",
)

# Resolution times of 90 days or more are excluded, as are negative ones.
MAX_HOURS = 90 * 24
HOLDOUT_PERIOD = timedelta(days=60)
PERCENTILES = (50, 90, 99)


def resolution_features(requests: DataFrame, run_date: date) -> DataFrame:
    """Build features for requests with a valid resolution time, holding out the last 60 days."""
    created_date = col("complaint_created_date")
    return _filter_valid_durations(requests).select(
        "unique_key",
        created_date,
        month(created_date).cast("long").alias("month_of_year"),
        weekday(created_date).alias("day_of_week"),
        "borough",
        "complaint_type",
        "agency",
        "resolution_hours",
        (created_date >= run_date - HOLDOUT_PERIOD).alias("is_eval"),
    )


def compute_resolution_quantiles(requests: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 of valid resolution times per agency and complaint type.

    Hours are bounded integers, so each group aggregates to at most ``MAX_HOURS`` histogram bins
    before the shuffle. Quantiles from that histogram are exact and cheaper than a sketch.
    """
    keys = ["agency", "complaint_type"]
    group_window = Window.partitionBy(*keys)
    histogram = count_by(
        _filter_valid_durations(requests), [*keys, "resolution_hours"], "requests"
    ).withColumns(
        {
            "so_far": F.sum("requests").over(group_window.orderBy("resolution_hours")),
            "request_count": F.sum("requests").over(group_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = 100 * col("so_far") >= percent * col("request_count")
        return F.min(when(meets_threshold, col("resolution_hours"))).alias(
            f"p{percent}_hours"
        )

    return histogram.groupBy(*keys, "request_count").agg(
        *map(compute_percentile, PERCENTILES)
    )


def build_passthrough_estimates(features: DataFrame) -> DataFrame:
    """Build estimates without a model, using each request's actual hours as its prediction."""
    predictions = features.withColumn(
        "predicted_resolution_hours", col("resolution_hours")
    )
    return format_estimates(predictions)


def format_estimates(predictions: DataFrame) -> DataFrame:
    """Project feature rows and their predictions to the serving schema for estimates."""
    return predictions.select(
        "unique_key",
        "complaint_created_date",
        "complaint_type",
        "agency",
        "borough",
        "is_eval",
        col("resolution_hours").alias("actual_resolution_hours"),
        col("predicted_resolution_hours").cast("double"),
    )


def rank_fastest_groups(estimates: DataFrame, limit: int | None = 25) -> DataFrame:
    """Rank borough and complaint type pairs by ascending mean estimate; ``limit=None`` keeps all."""
    group_stats = (
        estimates.filter(col("unique_key").isNotNull())
        .groupBy("borough", "complaint_type")
        .agg(
            count("*").alias("request_count"),
            avg("actual_resolution_hours").alias("avg_actual_hours"),
            avg("predicted_resolution_hours").alias("avg_predicted_hours"),
        )
    )
    return rank_rows(
        group_stats, ["avg_predicted_hours", "borough", "complaint_type"], limit
    )


def _filter_valid_durations(requests: DataFrame) -> DataFrame:
    return requests.filter(col("resolution_hours").between(0, MAX_HOURS - 1))
