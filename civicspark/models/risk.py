"""A random forest that predicts hourly incident pressure (summed severity) per borough."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, struct, var_pop, when, zeroifnull

from civicspark import schemas
from civicspark.models.errors import regression_errors
from civicspark.operators.relational import create_literal_frame, rank_rows

LABEL = "crime_pressure_score"
PREDICTION = "predicted_crime_pressure_score"

# Counts and shares from the predicted hour are excluded to avoid label leakage.
FEATURE_COLUMNS = (
    "borough",
    "hour",
    "day_of_week",
    "month",
    "is_weekend",
    *schemas.RECENT_HISTORY.names,
    *schemas.BOROUGH_MEASURES.names,
)

TOP_FEATURES = 5

# Sentinel for a missing demographic value. It is below all real values, so one split isolates it.
_MISSING = -1.0

_IMPORTANCE_SCHEMA = schemas.columns(
    feature=schemas.TEXT,
    importance_weight=schemas.LONG,
    importance_gain=schemas.DOUBLE,
    importance_cover=schemas.DOUBLE,
    rank=schemas.LONG,
    is_top=schemas.BOOLEAN,
)


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters. The same config and data give the same model on any cluster.

    Hourly counts are noisy, so a leaf needs ``min_leaf_rows`` rows and a split must explain
    ``min_gain_share`` of the label's variance. Bagging samples per task, so ``partitions`` is also
    part of the config. The table grows only with the date range, so a few partitions are enough.
    """

    trees: int = 80
    max_depth: int = 12
    min_leaf_rows: int = 50
    min_gain_share: float = 0.002
    partitions: int = 8


def fit(
    train_df: DataFrame, config: ForestConfig = ForestConfig()
) -> PipelineModel | None:
    """Fit the forest on all rows of ``train_df``, or return ``None`` if it is empty.

    The pipeline includes preprocessing, so a saved model applies directly to the feature table.
    """
    count, variance = train_df.select(F.count("*"), var_pop(LABEL)).first()
    if not count:
        return None
    keys = ["feature_date", "borough", "hour"]
    examples = train_df.repartition(config.partitions, *keys).sortWithinPartitions(
        *keys
    )

    impute_exprs = [
        f"coalesce(double({name}), {_MISSING}) AS input_{name}"
        for name in FEATURE_COLUMNS[1:]
    ]
    imputer = SQLTransformer(
        statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"
    )
    borough_indexer = StringIndexer(
        inputCol="borough",
        outputCol="input_borough",
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    ).fit(train_df)
    assembler = VectorAssembler(
        inputCols=[f"input_{name}" for name in FEATURE_COLUMNS], outputCol="inputs"
    )
    forest = RandomForestRegressor(
        featuresCol="inputs",
        labelCol=LABEL,
        predictionCol=PREDICTION,
        numTrees=config.trees,
        maxDepth=config.max_depth,
        maxBins=max(32, len(borough_indexer.labelsArray[0]) + 1),
        # Eleven features are mostly proxies for the borough, so with the default one-third
        # subset few splits would consider the hour.
        featureSubsetStrategy="0.8",
        minInstancesPerNode=config.min_leaf_rows,
        minInfoGain=config.min_gain_share * variance,
        cacheNodeIds=True,
        checkpointInterval=-1,
        seed=1,
    )
    preprocessor = PipelineModel([imputer, borough_indexer, assembler])
    return PipelineModel(
        [*preprocessor.stages, forest.fit(preprocessor.transform(examples))]
    )


def predict(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add a prediction column. The result is empty if ``model`` is ``None``."""
    if model is None:
        return features.limit(0).withColumn(PREDICTION, lit(None).cast("double"))
    return model.transform(features).select(*features.columns, PREDICTION)


def holdout_metrics(model: PipelineModel | None, split_df: DataFrame) -> DataFrame:
    """Return each holdout row's prediction along with the overall holdout metrics.

    ``baseline_score`` is the baseline prediction: the mean training label per borough and hour.
    """
    training_mean = avg(when(~col("is_eval"), col(LABEL)))
    baseline = zeroifnull(training_mean.over(Window.partitionBy("borough", "hour")))
    eval_df = predict(
        model, split_df.withColumn("baseline_score", baseline).filter("is_eval")
    )
    metrics = eval_df.select(struct(*regression_errors(col(LABEL), col(PREDICTION))))
    return eval_df.withColumn("errors", metrics.scalar()).select(
        "feature_date",
        "borough",
        "hour",
        LABEL,
        "baseline_score",
        PREDICTION,
        "errors.*",
    )


def feature_importance(
    spark: SparkSession, model: PipelineModel | None, path: str
) -> DataFrame:
    """Return each feature's split count, and the mean gain and row count of those splits.

    MLlib only exposes a normalized gain, so this aggregates the node table of the model saved
    at ``path``. The result is empty if ``model`` is ``None``.
    """
    if model is None:
        return create_literal_frame(spark, [], _IMPORTANCE_SCHEMA)
    forest_dir = f"{len(model.stages) - 1}_{model.stages[-1].uid}"
    nodes = spark.read.parquet(f"{path}/stages/{forest_dir}/data").select("nodeData.*")
    split_stats = (
        nodes.filter(col("leftChild") >= 0)
        .groupBy(col("split.featureIndex").alias("position"))
        .agg(
            F.count("*").alias("importance_weight"),
            avg("gain").alias("importance_gain"),
            avg("rawCount").alias("importance_cover"),
        )
    )
    features = spark.tvf.posexplode(lit(list(FEATURE_COLUMNS))).toDF(
        "position", "feature"
    )
    importances = (
        features.join(split_stats, "position", "left").drop("position").fillna(0)
    )
    order_by = [desc("importance_gain"), desc("importance_weight"), "feature"]
    return rank_rows(importances, order_by, len(FEATURE_COLUMNS)).select(
        *importances.columns, "rank", (col("rank") <= TOP_FEATURES).alias("is_top")
    )
