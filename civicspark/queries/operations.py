"""Warehouse-wide jobs and data quality checks."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, upper

from civicspark.models.resolution import errors_by
from civicspark.operators import incidents, quality
from civicspark.operators.area_components import SIGNAL_COLUMNS
from civicspark.operators.area_index import COMPONENT_SCORES, area_index
from civicspark.operators.demographics import borough_demographics, neighborhood_changes
from civicspark.operators.relational import count_by, union_by_name
from civicspark.operators.risk_features import INCIDENT_COLUMNS, risk_features
from civicspark.plans import rebuild, refresh
from civicspark.plans.imports import import_raw_tables
from civicspark.queries.dataset import NOW, Dataset
from civicspark.session import materialize, run_concurrently
from civicspark.warehouse import Table, Warehouse, tables


def daily_refresh(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Run the daily job and return the area index with feature and prediction row counts."""
    warehouse = Warehouse.scratch(spark)
    import_raw_tables(warehouse, folder)
    refresh.daily_refresh(warehouse, folder, now)

    summary = warehouse.read(tables.AREA_LABELS).select(
        "borough",
        "latest_signal_day",
        "latest_crime_day",
        "latest_alert_day",
        "street_signal_count_7d",
        "crime_count_90d",
        "transit_alert_count",
        *COMPONENT_SCORES,
        "area_score",
    )
    tables_to_count = {
        "feature_rows": tables.RISK_FEATURES,
        "prediction_rows": tables.RISK_PREDICTIONS,
    }
    for count_column, table in tables_to_count.items():
        counts = count_by(warehouse.read(table), ["borough"], count_column)
        summary = summary.join(counts, "borough", "left")
    return summary.fillna(0, list(tables_to_count))


def nightly_request_refresh(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Run the nightly request job and return row counts and holdout error per borough."""
    warehouse = Warehouse.scratch(spark)
    import_raw_tables(warehouse, folder, [tables.RAW_REQUESTS])
    refresh.request_refresh(warehouse, folder, now)

    fact, features, scores = map(
        warehouse.read,
        (tables.REQUEST_FACT, tables.RESOLUTION_FEATURES, tables.RESOLUTION_SCORES),
    )
    latest_day = F.max("complaint_created_date").alias("latest_day")
    metric_dfs = [
        fact.groupBy("borough").agg(count("*").alias("request_count"), latest_day),
        count_by(features.filter(~col("is_eval")), ["borough"], "fitted_rows"),
        count_by(features.filter("is_eval"), ["borough"], "eval_rows"),
        count_by(scores, ["borough"], "scored_rows"),
        errors_by(scores, "borough").select("borough", "baseline_mae", "mae"),
    ]
    metrics = union_by_name(metric_dfs)
    summary = metrics.groupBy("borough").agg(
        *[F.max(name).alias(name) for name in metrics.columns[1:]]
    )
    return summary.fillna(0, ["fitted_rows", "eval_rows", "scored_rows"])


def refresh_demographics(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Run the yearly job and compare each neighborhood before and after the refresh.

    Each row also has its borough's population feature and risk prediction row count.
    """
    data = Dataset(spark, folder, now)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: import_raw_tables(
            warehouse, folder, [tables.RAW_CENSUS, tables.RAW_CROSSWALK]
        ),
        lambda: warehouse.replace(tables.INCIDENT_FACT, data.incidents()),
    )
    refresh.demographic_refresh(warehouse, folder, now)

    features, predictions = map(
        warehouse.read, (tables.RISK_FEATURES, tables.RISK_PREDICTIONS)
    )
    population = F.max("total_population").alias("feature_population")
    prediction_counts = count_by(predictions, ["borough"], "prediction_rows")
    borough_stats = (
        features.groupBy("borough")
        .agg(population)
        .join(prediction_counts, "borough", "left")
    )
    return (
        neighborhood_changes(data.neighborhoods(), warehouse.read(tables.NEIGHBORHOODS))
        .join(borough_stats, upper("new_borough") == col("borough"), "left")
        .drop("borough")
        .fillna(0, ["prediction_rows"])
    )


def rebuild_warehouse(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Rebuild the cleaned, fact, mart and feature tables and return row counts and date ranges."""
    data = Dataset(spark, folder, now)
    raw_tables = {table.name: data.raw(table) for table in tables.RAW}
    table_names = [
        step.table.name
        for step in rebuild.get_build_steps(now)
        if step.table != tables.AREA_LABELS
    ]
    report = rebuild.rebuild(Warehouse.scratch(spark), now, table_names, raw_tables)
    return report.profiles.select("table_name", "row_count", "first_day", "last_day")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required column."""
    return quality.check_not_null(_build_checked_tables(Dataset(spark, folder)))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicates for each key that should be unique."""
    return quality.check_unique(_build_checked_tables(Dataset(spark, folder)))


def missing_load_days(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Find date gaps in the three event tables, up to and including yesterday."""
    data = Dataset(spark, folder, now)
    event_dates = union_by_name(
        data.raw(table).select(
            lit(table.name).alias("table_name"), to_date(table.day_of).alias("day")
        )
        for table in tables.RAW
        if table.day_of
    )
    return quality.missing_days(event_dates, through=now.date() - timedelta(days=1))


def data_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first day, last day and row count of both fact tables."""
    data = Dataset(spark, folder)
    dates_by_dataset = {
        "incidents": data.incidents("complaint_date"),
        "requests": data.requests("complaint_created_date"),
    }
    return union_by_name(
        quality.get_data_range(fact.toDF("day"), "day").select(
            lit(name).alias("dataset"), "*"
        )
        for name, fact in dates_by_dataset.items()
    )


def incident_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw and fact incident row counts per source, with reasons for dropped rows."""
    return incidents.reconcile_row_counts(
        Dataset(spark, folder).raw(tables.RAW_INCIDENTS)
    )


def _build_checked_tables(data: Dataset) -> dict[str, DataFrame]:
    """Return the tables that have quality checks, computing shared upstream tables only once."""

    def read_or_materialize(
        table: Table, read: Callable[..., DataFrame], *columns: str
    ) -> DataFrame:
        return (
            read(*columns) if data.warehouse.has(table) else materialize(read(*columns))
        )

    fact, signals, alerts, neighborhoods = run_concurrently(
        data.spark,
        lambda: read_or_materialize(
            tables.INCIDENT_FACT, data.incidents, "complaint_id", *INCIDENT_COLUMNS
        ),
        lambda: read_or_materialize(
            tables.STREET_SIGNALS, data.signals, *SIGNAL_COLUMNS
        ),
        lambda: read_or_materialize(tables.CLEAN_ALERTS, data.alerts),
        lambda: read_or_materialize(tables.NEIGHBORHOODS, data.neighborhoods),
    )
    index = data.published(tables.AREA_INDEX)
    features = data.published(tables.RISK_FEATURES)
    return {
        "request_fact": data.requests(*quality.REQUIRED_COLUMNS["request_fact"]),
        "street_signals": signals,
        "incident_fact": fact,
        "clean_alerts": alerts,
        "area_index": index or area_index(signals, fact, alerts),
        "clean_census": data.census(),
        "clean_crosswalk": data.crosswalk(),
        "neighborhood_demographics": neighborhoods,
        "risk_features": features
        or risk_features(fact, borough_demographics(neighborhoods)),
    }
