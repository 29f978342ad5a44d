"""Queries for the hourly risk features and the risk model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civicspark.models import risk as forest
from civicspark.operators import risk_features as features
from civicspark.plans import risk
from civicspark.queries.dataset import Dataset
from civicspark.session import materialize
from civicspark.warehouse import Warehouse, tables


def hourly_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return incident counts and total severity by day, borough and hour."""
    return features.compute_hourly_severity(
        Dataset(spark, folder).incidents(*features.INCIDENT_COLUMNS)
    )


def trailing_incident_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return incident counts over the preceding 7, 14 and 30 days for each day and borough."""
    return features.compute_trailing_history(
        Dataset(spark, folder).incidents(*features.INCIDENT_COLUMNS)
    )


def risk_features(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the dense feature table, with one row per day, borough and hour."""
    features_df = Dataset(spark, folder).risk_features()
    return Warehouse.scratch(spark).publish(tables.RISK_FEATURES, features_df)


def risk_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label, holdout flag and split rule for each feature row."""
    panel_df = Dataset(spark, folder).hourly_panel()
    labels_df = panel_df.select("feature_date", "borough", "hour", forest.LABEL)
    return features.with_holdout(materialize(labels_df))


def train_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the risk model, and return the training summary."""
    features_df = materialize(Dataset(spark, folder).risk_features())
    return risk.train(Warehouse.scratch(spark), features_df).drop(
        "model_name", "model_type", "trained_at"
    )


def risk_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prediction for each holdout row, along with overall error metrics."""
    split_df = features.with_holdout(
        materialize(Dataset(spark, folder).risk_features())
    )
    return forest.holdout_metrics(
        forest.fit(split_df.filter(~col("is_eval"))), split_df
    )


def predict_latest_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the saved model's predictions for the latest feature date."""
    warehouse, features_df = create_trained_warehouse(Dataset(spark, folder))
    return risk.publish_predictions(warehouse, risk.load_model(warehouse), features_df)


def risk_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the saved model's feature importances."""
    warehouse, _ = create_trained_warehouse(Dataset(spark, folder))
    return risk.publish_importance(warehouse, risk.load_model(warehouse))


def create_trained_warehouse(data: Dataset) -> tuple[Warehouse, DataFrame]:
    """Train a model in a scratch warehouse, and return the warehouse and the features."""
    warehouse = Warehouse.scratch(data.spark)
    features_df = materialize(data.risk_features())
    risk.train(warehouse, features_df)
    return warehouse, features_df
