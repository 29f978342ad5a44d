"""Train, apply and backtest the resolution-time model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from civicspark.days import DayRange
from civicspark.models import resolution
from civicspark.models.resolution import ResolutionModel
from civicspark.operators.relational import union_by_name
from civicspark.operators.resolution_times import (
    HOLDOUT_PERIOD,
    format_estimates,
    build_passthrough_estimates,
)
from civicspark.session import materialize, run_concurrently
from civicspark.warehouse import Warehouse, tables

PASSTHROUGH_ESTIMATES_VIEW = "copied_resolution_estimates"


def model_path(warehouse: Warehouse) -> str:
    """Return the model's storage path in the warehouse."""
    return f"{warehouse.root}/models/resolution_time"


def train(
    warehouse: Warehouse, features: DataFrame, num_trees: int = resolution.TREES
) -> DataFrame:
    """Fit the model on the training split, save it and return its holdout error metrics.

    If there are no training rows, the result is empty and the warehouse is treated as having no
    model.
    """
    train_df = features.filter(~col("is_eval"))
    holdout_df = features.filter("is_eval")
    model = resolution.fit(train_df, num_trees)
    if model:
        model.save(model_path(warehouse))
    metrics = resolution.evaluate(model, train_df, holdout_df)
    return warehouse.publish(
        tables.RESOLUTION_TRAINING, metrics if model else metrics.limit(0)
    )


def load_model(warehouse: Warehouse) -> ResolutionModel | None:
    """Load the latest training run's model, or return ``None`` if it had no training rows."""
    if warehouse.read(tables.RESOLUTION_TRAINING).isEmpty():
        return None
    return ResolutionModel.load(warehouse.spark, model_path(warehouse))


def score(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Score every request with the saved model and write its estimated and actual hours."""
    estimates = format_estimates(resolution.predict(load_model(warehouse), features))
    return warehouse.publish(tables.RESOLUTION_SCORES, estimates)


def publish_passthrough_estimates(features: DataFrame) -> DataFrame:
    """Register and return a temp view of the passthrough estimates, which need no model."""
    build_passthrough_estimates(features).createOrReplaceTempView(
        PASSTHROUGH_ESTIMATES_VIEW
    )
    return features.sparkSession.table(PASSTHROUGH_ESTIMATES_VIEW)


def evaluate_rolling_holdout(
    features: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return error metrics for the 60 days before each run date, training on all earlier data.

    Errors that increase across run dates indicate model drift.
    """
    created_date = col("complaint_created_date")

    def run_backtest(run_date: date) -> DataFrame:
        holdout_days = DayRange.half_open(run_date - HOLDOUT_PERIOD, run_date)
        train_df = features.filter(created_date < holdout_days.first)
        model = resolution.fit(train_df)
        metrics = resolution.evaluate(
            model, train_df, features.filter(holdout_days.covers(created_date))
        )
        return materialize(metrics.select(lit(run_date).alias("run_date"), "*"))

    jobs = [partial(run_backtest, run_date) for run_date in run_dates]
    return union_by_name(run_concurrently(features.sparkSession, *jobs))
