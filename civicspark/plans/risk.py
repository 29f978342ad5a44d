"""Train the risk model, publish its predictions and score scenarios."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    date_sub,
    isnan,
    isnull,
    lit,
)

from civicspark.models import risk
from civicspark.models.risk import ForestConfig
from civicspark.operators import scenarios as scoring
from civicspark.operators.relational import filter_latest_days
from civicspark.operators.risk_features import with_holdout
from civicspark.session import materialize, run_concurrently
from civicspark.warehouse import Warehouse, tables

log = logging.getLogger(__name__)

MODEL_NAME = "incident_risk"


def model_path(warehouse: Warehouse) -> str:
    """Return the model's storage path in the warehouse."""
    return f"{warehouse.root}/models/{MODEL_NAME}"


def train(
    warehouse: Warehouse, features: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Fit the model on the training split, save it and return the run summary.

    ``features`` is read several times, so it should be stored or materialized. If there are no
    training rows, the summary is empty and the warehouse is treated as having no model.
    """
    split_df = with_holdout(features)
    model = risk.fit(split_df.filter(~col("is_eval")), forest)
    tree_depths = []
    if model:
        model.write().overwrite().save(model_path(warehouse))
        tree_depths = [tree.depth for tree in model.stages[-1].trees]
    summary = split_df.select(
        lit(MODEL_NAME).alias("model_name"),
        lit("random_forest_regressor").alias("model_type"),
        current_timestamp().alias("trained_at"),
        count("*").alias("feature_rows"),
        count_if(~col("is_eval")).alias("fitted_rows"),
        count_if("is_eval").alias("eval_rows"),
        F.min("feature_date").alias("training_start_date"),
        F.max("feature_date").alias("training_end_date"),
        lit(len(tree_depths)).cast("long").alias("tree_count"),
        lit(max(tree_depths, default=0)).cast("long").alias("deepest_tree"),
    )
    return warehouse.publish(
        tables.RISK_TRAINING, summary.filter(col("fitted_rows") > 0)
    )


def load_model(warehouse: Warehouse) -> PipelineModel | None:
    """Load the latest training run's model, or return ``None`` if it had no training rows."""
    if warehouse.read(tables.RISK_TRAINING).isEmpty():
        return None
    return PipelineModel.load(model_path(warehouse))


def publish_importance(warehouse: Warehouse, model: PipelineModel | None) -> DataFrame:
    """Write the saved model's feature importances."""
    importance = risk.feature_importance(warehouse.spark, model, model_path(warehouse))
    return warehouse.publish(tables.RISK_IMPORTANCE, importance)


def publish_predictions(
    warehouse: Warehouse, model: PipelineModel | None, features: DataFrame
) -> DataFrame:
    """Write predictions for every borough and hour of the latest feature date."""
    latest_features = filter_latest_days(features, "feature_date", 1).select(
        "feature_date", *risk.FEATURE_COLUMNS
    )
    predictions = materialize(risk.predict(model, latest_features))
    if not predictions.filter(
        isnull(risk.PREDICTION) | isnan(risk.PREDICTION)
    ).isEmpty():
        raise RuntimeError(
            "the risk model left hours without a prediction; nothing was published"
        )
    return warehouse.publish(tables.RISK_PREDICTIONS, predictions)


def publish_latest(warehouse: Warehouse) -> None:
    """Write the saved model's feature importances and predictions for the published features."""
    model = load_model(warehouse)
    latest_features = warehouse.scan_latest(tables.RISK_FEATURES, 1)
    run_concurrently(
        warehouse.spark,
        lambda: publish_importance(warehouse, model),
        lambda: publish_predictions(warehouse, model, latest_features),
    )


def score_scenarios(
    warehouse: Warehouse,
    scenarios: DataFrame,
    features: DataFrame,
    incidents: DataFrame,
) -> DataFrame:
    """Score and explain scenarios with the saved model, and write the scores and top features.

    Scenarios whose borough has no prediction are written with a null score and trigger a warning.
    """
    model = load_model(warehouse)
    importance = risk.feature_importance(warehouse.spark, model, model_path(warehouse))
    latest_features = filter_latest_days(features, "feature_date", 1)
    null_predictions = latest_features.withColumn(
        risk.PREDICTION, lit(None).cast("double")
    )
    predictions = risk.predict(model, latest_features) if model else null_predictions
    areas = scoring.build_area_context(predictions, risk.PREDICTION)
    cutoff_date = features.select(
        date_sub(F.max("feature_date"), scoring.RECENT_OFFENSE_DAYS)
    ).scalar()
    areas = scoring.with_recent_offenses(
        areas, incidents.filter(col("complaint_date") > cutoff_date)
    )
    explained_scores = scoring.with_verdicts(
        scoring.explain_scores(scoring.compute_scores(scenarios, materialize(areas)))
    )

    scores, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(tables.SCENARIO_SCORES, explained_scores),
        lambda: warehouse.replace(
            tables.SCENARIO_TOP_FEATURES, importance.filter("is_top")
        ),
    )
    if unscored_count := scores.filter(col("score").isNull()).count():
        log.warning(
            "%d scenarios have no score: nothing is predicted for their borough",
            unscored_count,
        )
    return scores
