"""Queries for the incident dashboard panels.

``window`` defaults to the latest 90 days with data, and ``borough`` to the whole city.
``plans.dashboards.build_incident_dashboard`` computes all panels in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from civicspark import city
from civicspark.days import DayRange
from civicspark.operators import incident_map, incident_reports
from civicspark.operators.incidents import get_recent_incidents
from civicspark.operators.relational import filter_by_borough
from civicspark.plans.dashboards import (
    WINDOW_DAYS,
    IncidentPeriod,
    read_published_incidents,
)
from civicspark.queries.dataset import NOW, Dataset
from civicspark.session import materialize
from civicspark.warehouse import tables

_HEADLINE_DIMENSIONS = ("complaint_hour", "law_category", "offense_label")


def incident_overview(
    spark: SparkSession,
    folder: str,
    window: DayRange | None = None,
    borough: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Count incidents by borough, law category, day and weekday-hour, citywide and per borough."""
    dimensions = ["complaint_hour", "law_category"]
    counts, _ = _window_and_latest_counts(
        Dataset(spark, folder, now), dimensions, window, borough
    )
    return incident_reports.overview(counts)


def daily_top_offenses(
    spark: SparkSession,
    folder: str,
    window: DayRange | None = None,
    borough: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Return each day's incident total and five most frequent offenses."""
    counts, _ = _window_and_latest_counts(
        Dataset(spark, folder, now), ["offense_description"], window, borough
    )
    return incident_reports.daily_top_offenses(counts)


def top_offenses(
    spark: SparkSession,
    folder: str,
    top: int = 10,
    window: DayRange | None = None,
    borough: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Return the most frequent offenses for the window and, separately, for the latest day."""
    dimensions = ["offense_label", "law_category"]
    counts, latest_counts = _window_and_latest_counts(
        Dataset(spark, folder, now), dimensions, window, borough
    )
    return incident_reports.top_offenses(counts, latest_counts, top)


def incident_rate_per_100k(
    spark: SparkSession,
    folder: str,
    window: DayRange | None = None,
    borough: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Return each borough's incident rate per 100,000 residents, with its demographics."""
    data = Dataset(spark, folder, now)
    counts, _ = _window_and_latest_counts(data, [], window, borough)
    return incident_reports.compute_rate_per_100k(counts, data.boroughs())


def weekday_hour_heatmap(
    spark: SparkSession,
    folder: str,
    window: DayRange | None = None,
    borough: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Compute incident density for all 168 hours of the week."""
    counts, _ = _window_and_latest_counts(
        Dataset(spark, folder, now), ["complaint_hour"], window, borough
    )
    return incident_reports.weekday_hour_heatmap(counts)


def hourly_profile(
    spark: SparkSession,
    folder: str,
    window: DayRange | None = None,
    borough: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Count incidents by hour of day and law category."""
    dimensions = ["complaint_hour", "law_category"]
    counts, _ = _window_and_latest_counts(
        Dataset(spark, folder, now), dimensions, window, borough
    )
    return incident_reports.hourly_profile(counts)


def filing_mix(
    spark: SparkSession,
    folder: str,
    window: DayRange | None = None,
    borough: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Compute incident shares by borough, or by law category if no borough has incidents."""
    counts, _ = _window_and_latest_counts(
        Dataset(spark, folder, now), ["law_category"], window, borough
    )
    return incident_reports.compute_incident_shares(counts)


def headline_metrics(
    spark: SparkSession,
    folder: str,
    window: DayRange | None = None,
    borough: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Return the incident total, top borough by volume, highest rate, peak hour and top offense."""
    data = Dataset(spark, folder, now)
    counts, latest_counts = _window_and_latest_counts(
        data, _HEADLINE_DIMENSIONS, window, borough
    )
    return incident_reports.headline_metrics(counts, latest_counts, data.boroughs())


def borough_focus_report(
    spark: SparkSession,
    folder: str,
    window: DayRange | None = None,
    borough: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Build a dashboard summary for every borough that appears in the full incident history."""
    data = Dataset(spark, folder, now)
    counts, latest_counts = _window_and_latest_counts(
        data, _HEADLINE_DIMENSIONS, window, borough
    )
    known_boroughs = filter_by_borough(data.incidents("borough"), borough).distinct()
    return incident_reports.build_borough_summaries(
        known_boroughs, counts, latest_counts, data.boroughs()
    )


def stable_map_sample(
    spark: SparkSession,
    folder: str,
    size: int = 1500,
    window: DayRange | None = None,
    borough: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Return a deterministic sample of the window's incidents for the map."""
    data = Dataset(spark, folder, now)
    columns = incident_map.POINT_COLUMNS
    if data.warehouse.has(tables.INCIDENT_FACT):
        period, incidents = read_published_incidents(data.warehouse, now.date(), window)
        window_incidents = period.in_window(incidents)
    elif window:
        window_incidents = _incidents_since_window_start(data, columns, window).filter(
            window.covers("complaint_date")
        )
    else:
        window_incidents = _incidents_since_window_start(data, columns, None).filter(
            col("complaint_date") <= now.date()
        )
    return incident_map.deterministic_sample(
        filter_by_borough(window_incidents, borough), size
    )


def latest_day_map_points(
    spark: SparkSession,
    folder: str,
    law_categories: Sequence[str] = city.LAW_CATEGORIES,
    focus: str | None = None,
) -> DataFrame:
    """Return the latest day's mappable incidents, each with its offense family and links."""
    incidents = Dataset(spark, folder).incidents(
        *incident_map.POINT_COLUMNS, latest_days=1
    )
    points = incident_map.filter_mappable(incidents, law_categories, focus)
    return incident_map.with_links(points).drop(
        "source_dataset", "premise_type", "street_view_url"
    )


def offense_family_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count mappable incidents by day and offense family, flagging each day's top family."""
    columns = ("complaint_date", "borough", "law_category", "offense_description")
    points = incident_map.filter_mappable(Dataset(spark, folder).incidents(*columns))
    return incident_map.family_summary(points)


def latest_incident_window(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return the dashboard's default date range and its incident count."""
    counts = incident_reports.daily_counts(
        Dataset(spark, folder).incidents("complaint_date"), []
    )
    return incident_reports.get_latest_window(counts, now.date(), WINDOW_DAYS)


def severity_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time incident counts by borough and law category."""
    counts = _all_time_counts(Dataset(spark, folder), ["borough", "law_category"])
    return incident_reports.count_by_borough_and_severity(counts)


def all_time_top_offenses(spark: SparkSession, folder: str, top: int = 25) -> DataFrame:
    """Return the most frequent offense descriptions across the full history."""
    counts = _all_time_counts(Dataset(spark, folder), ["offense_description"])
    return incident_reports.rank_offenses_by_frequency(counts, top)


def _window_and_latest_counts(
    data: Dataset,
    dimensions: Sequence[str],
    window: DayRange | None,
    borough: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the window and latest-day counts, grouped by day, borough and ``dimensions``."""
    today = data.now.date()
    dimensions = ["borough", *dimensions]
    if data.warehouse.has(tables.INCIDENT_FACT):
        period, incidents = read_published_incidents(data.warehouse, today, window)
        counts = materialize(incident_reports.daily_counts(incidents, dimensions))
    else:
        incidents = _incidents_since_window_start(
            data, incident_reports.required_columns(dimensions), window
        )
        counts = materialize(incident_reports.daily_counts(incidents, dimensions))
        period = IncidentPeriod.of(
            counts.select(F.max("complaint_date")).first()[0], today, window
        )
    counts = filter_by_borough(counts, borough)
    return period.in_window(counts), period.on_latest_day(counts)


def _incidents_since_window_start(
    data: Dataset, columns: Sequence[str], window: DayRange | None
) -> DataFrame:
    """Derive incidents from the raw table, covering at least the window and the latest day."""
    lookback_args = (1, window.first) if window else (WINDOW_DAYS, data.now.date())
    return get_recent_incidents(data.raw(tables.RAW_INCIDENTS), columns, *lookback_args)


def _all_time_counts(data: Dataset, dimensions: Sequence[str]) -> DataFrame:
    incidents = data.incidents(*incident_reports.required_columns(dimensions))
    return incident_reports.daily_counts(incidents, dimensions)
