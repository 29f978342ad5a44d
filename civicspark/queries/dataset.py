"""Table access and the default reference time for queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators import (
    alerts,
    area_components,
    area_index,
    demographics,
    incidents,
    requests,
    resolution_times,
    risk_features,
)
from civicspark.sources.inputs import read_documents, read_table
from civicspark.warehouse import Table, Warehouse, tables

# Default reference time (UTC). Queries avoid the system clock so that results are reproducible.
NOW = datetime(2025, 4, 4, 12)


class Dataset:
    """Lazy DataFrames over a folder of input tables or a warehouse, as of ``now``.

    Published tables are read directly. Otherwise, the same rows are derived from the raw tables.
    Prefer published tables for reports over a large history: they allow column and partition
    pruning, whereas deriving a table requires deduplicating the full history.
    """

    def __init__(self, spark: SparkSession, folder: str, now: datetime = NOW) -> None:
        self.spark = spark
        self.folder = folder
        self.now = now
        self.warehouse = Warehouse(spark, folder)

    def raw(self, table: Table) -> DataFrame:
        """Read a raw table from the warehouse, falling back to the input table."""
        return self.published(table) or read_table(self.spark, self.folder, table.name)

    def documents(self, name: str) -> DataFrame:
        """Read an input table of fetched documents."""
        return read_documents(self.spark, self.folder, name)

    def published(
        self, table: Table, columns: Sequence[str] = (), latest_days: int | None = None
    ) -> DataFrame | None:
        """Read a published table, optionally limited to ``columns`` and ``latest_days``.

        Return ``None`` if the table does not exist.
        """
        warehouse = self.warehouse
        if not warehouse.has(table):
            return None
        df = (
            warehouse.scan_latest(table, latest_days)
            if latest_days
            else warehouse.read(table)
        )
        return df.select(*columns) if columns else df

    def requests(self, *columns: str) -> DataFrame:
        """Return the request fact table, optionally limited to ``columns``."""
        published = self.published(tables.REQUEST_FACT, columns)
        return published or requests.request_fact(
            self.raw(tables.RAW_REQUESTS), columns
        )

    def incidents(self, *columns: str, latest_days: int | None = None) -> DataFrame:
        """Return the incident fact table, optionally limited to ``columns`` and ``latest_days``."""
        if published := self.published(tables.INCIDENT_FACT, columns, latest_days):
            return published
        raw = self.raw(tables.RAW_INCIDENTS)
        if latest_days:
            return incidents.get_recent_incidents(raw, columns, latest_days)
        return incidents.incident_fact(raw, columns)

    def signals(self, *columns: str, latest_days: int | None = None) -> DataFrame:
        """Return the street signals, optionally limited to ``columns`` and ``latest_days``."""
        if published := self.published(tables.STREET_SIGNALS, columns, latest_days):
            return published
        raw = self.raw(tables.RAW_REQUESTS)
        if latest_days:
            raw = requests.filter_latest_signal_days(raw, latest_days)
        return requests.street_signals(raw, self.now, columns)

    def alerts(self) -> DataFrame:
        """Return the cleaned alerts."""
        published = self.published(tables.CLEAN_ALERTS)
        return published or alerts.clean_alerts(self.raw(tables.RAW_ALERTS))

    def latest_alerts(self) -> DataFrame:
        """Return the cleaned alerts for the latest day with data."""
        published = self.published(tables.CLEAN_ALERTS, latest_days=1)
        return published or alerts.clean_alerts(
            alerts.filter_latest_alert_day(self.raw(tables.RAW_ALERTS))
        )

    def census(self) -> DataFrame:
        """Return the cleaned census tracts."""
        published = self.published(tables.CLEAN_CENSUS)
        return published or demographics.clean_census(self.raw(tables.RAW_CENSUS))

    def crosswalk(self) -> DataFrame:
        """Return the cleaned crosswalk."""
        published = self.published(tables.CLEAN_CROSSWALK)
        return published or demographics.clean_crosswalk(self.raw(tables.RAW_CROSSWALK))

    def neighborhoods(self) -> DataFrame:
        """Return demographics per neighborhood."""
        published = self.published(tables.NEIGHBORHOODS)
        return published or demographics.neighborhood_demographics(
            self.census(), self.crosswalk()
        )

    def boroughs(self) -> DataFrame:
        """Return demographics per borough."""
        return demographics.borough_demographics(self.neighborhoods())

    def index_signals(self) -> DataFrame:
        """Return the street signals used to compute the area index."""
        components = area_components
        return self.signals(
            *components.SIGNAL_COLUMNS, latest_days=components.SIGNAL_DAYS
        )

    def index_incidents(self) -> DataFrame:
        """Return the incidents used to compute the area index."""
        components = area_components
        return self.incidents(
            *components.INCIDENT_COLUMNS, latest_days=components.INCIDENT_DAYS
        )

    def area_index(self) -> DataFrame:
        """Return the area index with its detail columns."""
        return self.published(tables.AREA_INDEX) or area_index.area_index(
            self.index_signals(), self.index_incidents(), self.latest_alerts()
        )

    def hourly_panel(self) -> DataFrame:
        """Return the incident-only risk features, or the full feature table if published."""
        return self.published(tables.RISK_FEATURES) or risk_features.hourly_panel(
            self.incidents(*risk_features.INCIDENT_COLUMNS)
        )

    def risk_features(self) -> DataFrame:
        """Return the risk model's feature table."""
        return self.published(tables.RISK_FEATURES) or risk_features.risk_features(
            self.incidents(*risk_features.INCIDENT_COLUMNS), self.boroughs()
        )

    def resolution_features(self) -> DataFrame:
        """Build the resolution-time feature table, with a holdout split relative to ``now``."""
        fact = self.requests(*resolution_times.REQUEST_COLUMNS)
        return resolution_times.resolution_features(fact, self.now.date())
