"""Queries for the area index and its components, labels and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators import area_components as parts
from civicspark.operators import area_index as index
from civicspark.plans.rebuild import with_build_time
from civicspark.queries.dataset import Dataset
from civicspark.warehouse import Warehouse, tables


def signal_category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Score each borough's street-signal categories over the latest 28 days."""
    stats = parts.signal_category_stats(Dataset(spark, folder).index_signals())
    return stats.drop("latest_signal_day")


def signal_borough_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each borough's street score and ranked categories."""
    stats = parts.signal_category_stats(Dataset(spark, folder).index_signals())
    return parts.signal_borough_rollup(stats).drop("latest_signal_day", "categories")


def incident_pressure_90d(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each borough's incident volume and late-night scores over the latest 90 days."""
    return parts.incident_pressure(Dataset(spark, folder).index_incidents())


def transit_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each borough's alert counts, transit score and top alert for the latest day."""
    return parts.transit_rollup(Dataset(spark, folder).latest_alerts())


def area_index(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return each borough's area score (38 to 96) and its components."""
    scores = with_build_time(Dataset(spark, folder).area_index())
    return (
        Warehouse.scratch(spark)
        .publish(tables.AREA_INDEX, scores)
        .select(*index.INDEX_COLUMNS)
    )


def area_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return each borough's score band, featured signal and text selections."""
    labeled = index.area_labels(with_build_time(Dataset(spark, folder).area_index()))
    published = Warehouse.scratch(spark).publish(tables.AREA_LABELS, labeled)
    return published.select("borough", "area_score", *index.LABEL_COLUMNS)


def area_bulletin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index, labels, display text and top transit alert for each borough's page."""
    labeled = index.area_labels(Dataset(spark, folder).area_index())
    return labeled.drop("ranked_categories", "built_at")


def area_rankings(
    spark: SparkSession, folder: str, limit: int = 10, borough: str | None = None
) -> DataFrame:
    """Return the highest-scoring boroughs, each with its featured signal and alert."""
    labeled = index.area_labels(Dataset(spark, folder).area_index())
    return index.area_rankings(labeled, limit, borough)


def area_index_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each borough's point-in-time scores for every past day."""
    data = Dataset(spark, folder)
    return index.area_index_history(
        data.signals(*parts.SIGNAL_COLUMNS),
        data.incidents(*parts.INCIDENT_COLUMNS),
        data.alerts(),
    )
