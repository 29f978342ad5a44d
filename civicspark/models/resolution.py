"""Gradient-boosted trees that predict service request resolution time in hours.

The five features have few distinct combinations, so requests are pre-aggregated to one weighted
row per combination. Under squared loss this fits the same trees as the individual requests would,
and avoids scanning every request at every level of every tree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from civicspark.models.errors import mean_absolute_error, regression_errors
from civicspark.operators.lookups import broadcast_if_small
from civicspark.session import materialize

LABEL = "resolution_hours"
PREDICTION = "predicted_resolution_hours"
CATEGORIES = ("complaint_type", "agency", "borough")
CALENDAR = ("month_of_year", "day_of_week")

TREES = 20

# Split candidates are sampled per task, so fixed partitioning makes training reproducible.
PARTITIONS = 4

# Pseudo-count of average requests used to smooth each target encoding toward the global mean.
_SMOOTHING_REQUESTS = 5


@dataclass(frozen=True)
class ResolutionModel:
    """The fitted trees and the target encoding table for their categorical features.

    A category's ``level`` is the offset of its mean hours from the global mean. Regression trees
    order categories this way when splitting anyway, but a lookup table has no cardinality limit,
    and categories unseen in training fall back to the global mean.
    """

    trees: GBTRegressionModel
    levels: DataFrame

    def save(self, path: str) -> None:
        """Save the model under ``path``, overwriting any existing model."""
        self.trees.write().overwrite().save(f"{path}/trees")
        self.levels.write.mode("overwrite").parquet(f"{path}/levels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ResolutionModel:
        """Load a saved model from ``path``."""
        encodings = broadcast_if_small(spark.read.parquet(f"{path}/levels"))
        return cls(GBTRegressionModel.load(f"{path}/trees"), encodings)


def fit(
    train_df: DataFrame, num_trees: int = TREES, num_partitions: int = PARTITIONS
) -> ResolutionModel | None:
    """Fit the model on all rows of ``train_df``, or return ``None`` if it is empty."""
    keys = [*CATEGORIES, *CALENDAR]
    agg_df = materialize(
        train_df.groupBy(*keys).agg(
            F.count("*").alias("requests"), F.sum(LABEL).alias("hours")
        )
    )
    count, global_mean = agg_df.select(
        F.count("*"), F.sum("hours") / F.sum("requests")
    ).first()
    if not count:
        return None
    residual_sum = F.sum("hours") - global_mean * F.sum("requests")
    per_category = (
        agg_df.unpivot(["requests", "hours"], list(CATEGORIES), "input", "category")
        .groupBy("input", "category")
        .agg((residual_sum / (F.sum("requests") + _SMOOTHING_REQUESTS)).alias("level"))
    )
    encodings = broadcast_if_small(materialize(per_category))
    examples = _assemble_features(agg_df, encodings).withColumn(
        LABEL, col("hours") / col("requests")
    )
    examples = examples.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    regressor = GBTRegressor(
        featuresCol="inputs",
        labelCol=LABEL,
        weightCol="requests",
        predictionCol=PREDICTION,
        maxIter=num_trees,
        stepSize=0.3,
        maxDepth=5,
        maxBins=128,
        seed=1,
    )
    return ResolutionModel(regressor.fit(examples), encodings)


def predict(model: ResolutionModel | None, features: DataFrame) -> DataFrame:
    """Add a non-negative prediction column. The result is empty if ``model`` is ``None``."""
    if model is None:
        return features.limit(0).withColumn(PREDICTION, lit(None).cast("double"))
    predicted = model.trees.transform(_assemble_features(features, model.levels))
    return predicted.select(
        *features.columns, greatest(PREDICTION, lit(0.0)).alias(PREDICTION)
    )


def evaluate(
    model: ResolutionModel | None, train_df: DataFrame, eval_df: DataFrame
) -> DataFrame:
    """Return one row with the training and holdout row counts and the holdout metrics.

    ``baseline_mae`` is the error of a baseline that always predicts the training mean. The
    metrics are null if ``model`` is ``None`` or the holdout set is empty.
    """
    label = col(LABEL)
    predictions = predict(model, eval_df).withColumn(
        "mean", train_df.select(avg(label)).scalar()
    )
    metrics = predictions.select(
        mean_absolute_error(label, col("mean")).alias("baseline_mae"),
        *regression_errors(label, col(PREDICTION)),
    )
    return metrics.select(
        train_df.select(F.count("*")).scalar().alias("fitted_rows"),
        eval_df.select(F.count("*")).scalar().alias("eval_rows"),
        "*",
    )


def errors_by(predictions: DataFrame, key: str) -> DataFrame:
    """Return training and holdout row counts and holdout metrics, grouped by ``key``.

    The baseline predicts the global training mean for every group. The metrics are null for
    groups with no holdout rows.
    """
    is_eval = col("is_eval")
    label = col("actual_resolution_hours")
    training_mean = predictions.filter(~is_eval).select(avg(label)).scalar()
    actual = when(is_eval, label)
    error = col(PREDICTION) - actual
    groups = predictions.withColumn("mean", training_mean).groupBy(key)
    return groups.agg(
        count_if(~is_eval).alias("fitted_rows"),
        count_if(is_eval).alias("eval_rows"),
        avg(actual).alias("avg_actual_hours"),
        mean_absolute_error(actual, col("mean")).alias("baseline_mae"),
        mean_absolute_error(actual, col(PREDICTION)).alias("mae"),
        sqrt(avg(error**2)).alias("rmse"),
        avg(error).alias("bias"),
    ).withColumn("relative_mae", try_divide("mae", "avg_actual_hours"))


def _assemble_features(df: DataFrame, encodings: DataFrame) -> DataFrame:
    for name in CATEGORIES:
        lookup_df = encodings.filter(col("input") == name).select(
            col("category").alias(f"known_{name}"), col("level").alias(f"{name}_level")
        )
        df = df.join(lookup_df, col(name).eqNullSafe(col(f"known_{name}")), "left")
    encoded_columns = [f"{name}_level" for name in CATEGORIES]
    assembler = VectorAssembler(
        inputCols=[*encoded_columns, *CALENDAR], outputCol="inputs"
    )
    return assembler.transform(df.fillna(0.0, encoded_columns))
