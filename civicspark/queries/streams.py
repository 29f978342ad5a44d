"""Run each streaming job over all available input in a data folder and return its output table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civicspark.queries.dataset import NOW
from civicspark.sources.inputs import read_stream, read_table
from civicspark.streaming.alert_snapshots import follow_alerts
from civicspark.streaming.closed_windows import LATENESS, start_closed_windows_stream
from civicspark.streaming.late_requests import follow_pages
from civicspark.streaming.request_windows import follow_requests
from civicspark.warehouse import Warehouse, tables


def stream_recent_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and distinct requests per five-minute window of creation time."""
    warehouse = Warehouse.scratch(spark)
    follow_requests(
        warehouse, read_stream(spark, folder, "raw_requests")
    ).awaitTermination()
    return warehouse.read(tables.REQUEST_WINDOWS).drop("batch_ids")


def stream_closed_windows(
    spark: SparkSession, folder: str, lateness: str = LATENESS, now: datetime = NOW
) -> DataFrame:
    """Return row and request counts for windows closed by the watermark, each published once."""
    warehouse = Warehouse.scratch(spark)
    requests_df = read_stream(spark, folder, "raw_requests")
    start_closed_windows_stream(
        warehouse, requests_df, lateness, now=now
    ).awaitTermination()
    return warehouse.read(tables.CLOSED_WINDOWS).drop("batch_id")


def stream_late_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert late and corrected records from the request pages and return one row per request."""
    warehouse = Warehouse.scratch(spark)
    pages_df = read_stream(spark, folder, "request_pages")
    follow_pages(
        warehouse, pages_df, read_table(spark, folder, "raw_requests")
    ).awaitTermination()
    return warehouse.read(tables.CURRENT_REQUESTS)


def stream_alert_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts from each day's latest readable snapshot."""
    warehouse = Warehouse.scratch(spark)
    follow_alerts(
        warehouse, read_stream(spark, folder, "alert_feeds")
    ).awaitTermination()
    return warehouse.read(tables.ALERT_SNAPSHOTS)
