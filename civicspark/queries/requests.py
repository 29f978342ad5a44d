"""Service request dashboard and lookup queries. ``window`` defaults to the last 90 days."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civicspark.days import DayRange
from civicspark.operators import request_reports
from civicspark.operators.marts import REQUEST_VOLUME_KEYS
from civicspark.operators.requests import (
    filter_created_since,
    request_fact,
    filter_by_matching_keys,
)
from civicspark.plans import dashboards
from civicspark.queries.dataset import NOW, Dataset
from civicspark.warehouse import tables


def request_overview(
    spark: SparkSession,
    folder: str,
    top: int = 8,
    window: DayRange | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Count the window's requests in total, by borough, by day and for the top request types."""
    data, window = Dataset(spark, folder), window or _default_window(now)
    return dashboards.request_overview(
        lambda: _build_fact_for_window(data, window),
        lambda: data.raw(tables.RAW_REQUESTS),
        window,
        top,
    )


def request_overview_fallback(
    spark: SparkSession,
    folder: str,
    top: int = 8,
    window: DayRange | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Build the request overview from the published fact table, falling back to the raw table."""
    data, window = Dataset(spark, folder), window or _default_window(now)
    return dashboards.request_overview(
        lambda: data.warehouse.scan(tables.REQUEST_FACT, window),
        lambda: data.raw(tables.RAW_REQUESTS),
        window,
        top,
    )


def request_data_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range of the published fact table, falling back to the raw table."""
    data = Dataset(spark, folder)
    return dashboards.get_request_data_range(
        lambda: data.warehouse.read(tables.REQUEST_FACT),
        lambda: data.raw(tables.RAW_REQUESTS),
    )


def request_type_trend(
    spark: SparkSession,
    folder: str,
    borough: str = "Bronx",
    window: DayRange | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Count one borough's requests by day and type."""
    window = window or _default_window(now)
    return request_reports.compute_type_trend(
        _build_fact_for_window(Dataset(spark, folder), window), borough, window
    )


def compare_boroughs(
    spark: SparkSession, folder: str, left: str = "Brooklyn", right: str = "Queens"
) -> DataFrame:
    """Compare request volume and mean resolution time for two boroughs."""
    requests = Dataset(spark, folder).requests("borough", "resolution_hours")
    return request_reports.compare_boroughs(requests, left, right)


def busiest_boroughs(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Rank boroughs by all-time request volume."""
    return request_reports.busiest_boroughs(
        Dataset(spark, folder).requests("borough"), limit
    )


def address_lookup(
    spark: SparkSession, folder: str, address: str = "4100 Quillmarrow Avenue"
) -> DataFrame:
    """Return the most frequent request types at a street address."""
    data = Dataset(spark, folder)
    address_filter = request_reports.is_at(address)
    requests = data.published(tables.REQUEST_FACT) or request_fact(
        filter_by_matching_keys(data.raw(tables.RAW_REQUESTS), address_filter)
    )
    return request_reports.address_lookup(requests, address)


def _default_window(now: datetime) -> DayRange:
    return DayRange.ending(now.date(), dashboards.WINDOW_DAYS)


def _build_fact_for_window(data: Dataset, window: DayRange) -> DataFrame:
    if data.warehouse.has(tables.REQUEST_FACT):
        return data.warehouse.scan(tables.REQUEST_FACT, window)
    recent_requests = filter_created_since(data.raw(tables.RAW_REQUESTS), window.first)
    return request_fact(recent_requests, REQUEST_VOLUME_KEYS)
