"""Build the incident and request dashboards, selecting the date window and source table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from civicspark.days import DayRange
from civicspark.operators import incident_map, incident_reports, request_reports
from civicspark.operators.demographics import borough_demographics
from civicspark.operators.quality import get_data_range
from civicspark.operators.relational import filter_by_borough
from civicspark.session import materialize
from civicspark.warehouse import MissingTableError, Warehouse, tables

log = logging.getLogger(__name__)

WINDOW_DAYS = 90

# Source labels indicating whether a result came from the request fact or the raw table.
FROM_FACT = "gold"
FROM_RAW = "bronze"

Reader = Callable[[], DataFrame]


@dataclass(frozen=True)
class IncidentPeriod:
    """The incident dashboard's date window and the latest day with data."""

    window: DayRange
    latest_day: date

    @classmethod
    def of(
        cls, latest_day: date | None, today: date, window: DayRange | None
    ) -> IncidentPeriod:
        """Create a period, defaulting to the 90 days ending on ``latest_day``, capped at today.

        Police data lags by weeks, so a window that always ended today would often be empty.
        """
        latest_day = latest_day or today
        return cls(
            window or DayRange.ending(min(latest_day, today), WINDOW_DAYS), latest_day
        )

    def in_window(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``complaint_date`` is within the window."""
        return df.filter(self.window.covers("complaint_date"))

    def on_latest_day(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``complaint_date`` is the latest day."""
        return df.filter(col("complaint_date") == self.latest_day)


def read_published_incidents(
    warehouse: Warehouse, today: date, window: DayRange | None = None
) -> tuple[IncidentPeriod, DataFrame]:
    """Return the dashboard period and the published incidents for its window and latest day."""
    period = IncidentPeriod.of(
        warehouse.latest_day(tables.INCIDENT_FACT), today, window
    )
    return period, warehouse.scan(
        tables.INCIDENT_FACT, [*period.window, period.latest_day]
    )


def build_incident_dashboard(
    warehouse: Warehouse,
    today: date,
    window: DayRange | None = None,
    borough: str | None = None,
    top_n: int = 10,
    sample_size: int = 1500,
) -> dict[str, DataFrame]:
    """Build all incident dashboard panels from the published tables, keyed by panel name.

    Only the period's date partitions are read, and all panels except the map share one scan.
    """
    demographics = borough_demographics(warehouse.read(tables.NEIGHBORHOODS))
    period, incidents = read_published_incidents(warehouse, today, window)
    incidents = filter_by_borough(incidents, borough)

    all_counts = materialize(incident_reports.daily_counts(incidents))
    counts = period.in_window(all_counts)
    latest_counts = period.on_latest_day(all_counts)
    latest_incidents = period.on_latest_day(incidents).select(
        *incident_map.POINT_COLUMNS
    )
    points = incident_map.filter_mappable(latest_incidents)
    return {
        "overview": incident_reports.overview(counts),
        "headline_metrics": incident_reports.headline_metrics(
            counts, latest_counts, demographics
        ),
        "top_offenses": incident_reports.top_offenses(counts, latest_counts, top_n),
        "daily_top_offenses": incident_reports.daily_top_offenses(counts),
        "rates": incident_reports.compute_rate_per_100k(counts, demographics),
        "heatmap": incident_reports.weekday_hour_heatmap(counts),
        "hourly_profile": incident_reports.hourly_profile(counts),
        "filing_mix": incident_reports.compute_incident_shares(counts),
        "map_sample": incident_map.deterministic_sample(
            period.in_window(incidents), sample_size
        ),
        "map_points": incident_map.with_links(points),
        "map_families": incident_map.family_summary(points),
    }


def request_overview(
    read_fact: Reader, read_raw: Reader, window: DayRange, top_n: int = 8
) -> DataFrame:
    """Build the request dashboard, tagged with the ``source`` it was read from.

    Uses the fact table if it is readable and has rows in the window. Otherwise falls back to the
    uncleaned raw table, so the dashboard stays available when a rebuild is delayed or fails.
    """
    source, sections = _summarize_with_fallback(
        read_fact, read_raw, lambda df: request_reports.count_by_section(df, window)
    )
    return request_reports.build_overview(sections, source, top_n)


def get_request_data_range(read_fact: Reader, read_raw: Reader) -> DataFrame:
    """Return the request dashboard's available date range, or no rows if both sources are empty."""

    def get_nonempty_range(df: DataFrame) -> DataFrame:
        return get_data_range(df, "complaint_created_date").filter(col("row_count") > 0)

    source, date_range = _summarize_with_fallback(
        read_fact, read_raw, get_nonempty_range
    )
    return date_range.select(lit(source).alias("source"), "*")


def _summarize_with_fallback(
    read_fact: Reader, read_raw: Reader, summarize: Callable[[DataFrame], DataFrame]
) -> tuple[str, DataFrame]:
    try:
        # Materialize eagerly, because a corrupt file only raises an error when it is read.
        summary = materialize(summarize(read_fact()))
        if not summary.isEmpty():
            return FROM_FACT, summary
    except (MissingTableError, PySparkException, Py4JJavaError) as error:
        log.warning(
            "answering from the raw requests, as the fact can't be read: %.200s", error
        )
    requests = read_raw().withColumn("complaint_created_date", to_date("created_date"))
    return FROM_RAW, materialize(summarize(requests))
