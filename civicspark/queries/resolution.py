"""Queries for actual and predicted service request resolution times."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civicspark.models.resolution import errors_by
from civicspark.operators import resolution_times
from civicspark.plans import resolution
from civicspark.queries.dataset import NOW, Dataset
from civicspark.warehouse import Warehouse, tables

# Backtest run dates, as offsets in days before ``now``.
BACKTEST_OFFSET_DAYS = (60, 30, 0)


def resolution_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median and upper quantiles of resolution time per agency and request type."""
    requests = Dataset(spark, folder).requests(
        "agency", "complaint_type", "resolution_hours"
    )
    return resolution_times.compute_resolution_quantiles(requests)


def resolution_features(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Publish and return the model's feature table."""
    return _create_warehouse_with_features(spark, folder, now)[1]


def train_resolution_model(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Train and save the model and return its holdout error metrics."""
    return resolution.train(*_create_warehouse_with_features(spark, folder, now))


def score_resolution(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Train the model, then publish and return its prediction for every resolved request."""
    warehouse, features = _create_warehouse_with_features(spark, folder, now)
    resolution.train(warehouse, features)
    return resolution.score(warehouse, features)


def resolution_errors_by_type(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return holdout error metrics and training row counts per request type."""
    errors = errors_by(score_resolution(spark, folder, now), "complaint_type")
    return errors.filter(col("eval_rows") > 0)


def resolution_rolling_holdout(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return error metrics for models retrained as of ``now`` and 30 and 60 days earlier."""
    _, features = _create_warehouse_with_features(spark, folder, now)
    run_dates = [now.date() - timedelta(days=offset) for offset in BACKTEST_OFFSET_DAYS]
    return resolution.evaluate_rolling_holdout(features, run_dates).drop("r2")


def copied_resolution_estimates(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Pass through each resolved request's actual hours as its estimate, without a model."""
    return resolution.publish_passthrough_estimates(
        Dataset(spark, folder, now).resolution_features()
    )


def fastest_resolutions(spark: SparkSession, folder: str, limit: int = 25) -> DataFrame:
    """Return the borough and request type pairs with the lowest mean actual resolution time."""
    estimates = copied_resolution_estimates(spark, folder)
    fastest_groups = resolution_times.rank_fastest_groups(estimates, limit).drop(
        "avg_actual_hours"
    )
    return fastest_groups.withColumnRenamed(
        "avg_predicted_hours", "avg_resolution_hours"
    )


def fastest_predicted_resolutions(
    spark: SparkSession, folder: str, top: int = 25, now: datetime = NOW
) -> DataFrame:
    """Rank all borough and type pairs by predicted resolution time, flagging the ``top`` fastest."""
    ranked = resolution_times.rank_fastest_groups(
        score_resolution(spark, folder, now), limit=None
    )
    return ranked.select(
        *ranked.columns[1:], "rank", (col("rank") <= top).alias("is_top")
    )


def _create_warehouse_with_features(
    spark: SparkSession, folder: str, now: datetime
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse.scratch(spark)
    features = Dataset(spark, folder, now).resolution_features()
    return warehouse, warehouse.publish(tables.RESOLUTION_FEATURES, features)
