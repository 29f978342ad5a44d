"""Definitions and storage layouts of all warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.types import ArrayType, StructType

from civicspark import schemas
from civicspark.operators.requests import with_age


@dataclass(frozen=True)
class Table:
    """A Parquet table stored under ``<layer>/<name>``.

    ``day`` is the partition column: a date or a streaming batch ID. If ``day_of`` is set, the
    partition column is derived as the UTC date of that timestamp column. Rows are sorted by the
    ``cluster`` columns within each file, so filters on them can skip pages and row groups.
    A partitioned table must declare its ``schema``, since it may have no files to infer it from.

    ``key`` is the record key used by merges and upserts. ``as_of`` recomputes the time-dependent
    columns of stored rows as of a later timestamp.
    """

    layer: str
    name: str
    schema: StructType | None = field(default=None, repr=False)
    day: str | None = None
    day_of: str | None = None
    cluster: tuple[str, ...] = ()
    key: str | None = None
    as_of: Callable[[DataFrame, Column], DataFrame] | None = field(
        default=None, repr=False
    )

    def shape(self, df: DataFrame) -> DataFrame:
        """Project ``df`` onto the stored columns, deriving the partition column if needed."""
        if self.schema:
            df = df.select(*self.schema.names)
        return df.withColumn(self.day, to_date(self.day_of)) if self.day_of else df

    @property
    def stored_schema(self) -> StructType | None:
        """The declared schema, plus the partition column if it is derived."""
        if self.day_of:
            return schemas.columns(self.schema, **{self.day: schemas.DATE})
        return self.schema


RAW_REQUESTS = Table(
    "raw",
    "raw_requests",
    schemas.RAW_REQUESTS,
    day="created_day",
    day_of="created_date",
    cluster=("borough", "complaint_type"),
    key="unique_key",
)
RAW_INCIDENTS = Table(
    "raw",
    "raw_incidents",
    schemas.RAW_INCIDENTS,
    day="start_day",
    day_of="cmplnt_fr_dt",
    cluster=("boro_nm", "law_cat_cd", "ofns_desc"),
    key="cmplnt_num",
)
RAW_ALERTS = Table(
    "raw",
    "raw_alerts",
    schemas.RAW_ALERTS,
    day="snapshot_date",
    day_of="snapshot_ts",
    cluster=("mode", "alert_type"),
)
RAW_CENSUS = Table(
    "raw", "raw_census", schemas.RAW_CENSUS, cluster=("county_fips", "geoid")
)
RAW_CROSSWALK = Table(
    "raw", "raw_crosswalk", schemas.RAW_CROSSWALK, cluster=("ntacode", "geoid")
)
RAW = (RAW_REQUESTS, RAW_INCIDENTS, RAW_ALERTS, RAW_CENSUS, RAW_CROSSWALK)
BUILDINGS = Table("raw", "buildings")

STREET_SIGNALS = Table(
    "clean",
    "street_signals",
    schemas.STREET_SIGNALS,
    day="signal_date",
    cluster=("borough", "signal_category"),
    key="unique_key",
    as_of=with_age,
)
CLEAN_ALERTS = Table(
    "clean",
    "clean_alerts",
    schemas.CLEAN_ALERTS,
    day="snapshot_date",
    cluster=("borough_hint", "mode", "alert_type"),
)
CLEAN_CENSUS = Table("clean", "clean_census", cluster=("county_fips", "tract_geoid"))
CLEAN_CROSSWALK = Table("clean", "clean_crosswalk", cluster=("nta_code", "tract_geoid"))

REQUEST_FACT = Table(
    "marts",
    "request_fact",
    schemas.REQUEST_FACT,
    day="complaint_created_date",
    cluster=("borough", "complaint_type"),
    key="unique_key",
)
INCIDENT_FACT = Table(
    "marts",
    "incident_fact",
    schemas.INCIDENT_FACT,
    day="complaint_date",
    cluster=("borough", "law_category", "offense_description"),
    key="complaint_id",
)
DIM_BUILDING = Table("marts", "dim_building")
DIM_REQUEST_TYPE = Table("marts", "dim_request_type")
DIM_GEO = Table("marts", "dim_geo")
REQUEST_VOLUME_DAILY = Table("marts", "request_volume_daily")
INCIDENTS_BY_BOROUGH_DAY = Table("marts", "incidents_by_borough_day")
INCIDENTS_BY_HOUR = Table("marts", "incidents_by_hour")
OFFENSE_TOTALS = Table("marts", "offense_totals")
NEIGHBORHOODS = Table(
    "marts", "neighborhood_demographics", cluster=("borough", "nta_code")
)
AREA_INDEX = Table("marts", "area_index")
AREA_LABELS = Table("marts", "area_labels")

RISK_FEATURES = Table(
    "ml",
    "risk_features",
    schemas.RISK_FEATURES,
    day="feature_date",
    cluster=("borough", "hour"),
)
RISK_TRAINING = Table("ml", "risk_training")
RISK_IMPORTANCE = Table("ml", "risk_feature_importance")
RISK_PREDICTIONS = Table("ml", "latest_risk_predictions")
SCENARIO_SCORES = Table("ml", "scenario_scores")
SCENARIO_TOP_FEATURES = Table("ml", "scenario_top_features")
RESOLUTION_FEATURES = Table("ml", "resolution_features")
RESOLUTION_TRAINING = Table("ml", "resolution_training")
RESOLUTION_SCORES = Table("ml", "resolution_scores")

REQUEST_WINDOWS = Table(
    "live",
    "request_windows",
    schemas.columns(schemas.REQUEST_WINDOWS, batch_ids=ArrayType(schemas.LONG)),
    day="window_day",
    day_of="window_start",
)
CLOSED_WINDOWS = Table(
    "live",
    "closed_request_windows",
    schemas.columns(schemas.REQUEST_WINDOWS, batch_id=schemas.LONG),
    day="batch_id",
)
CURRENT_REQUESTS = Table(
    "live",
    "current_requests",
    schemas.CURRENT_REQUESTS,
    day="created_day",
    day_of="created_date",
    cluster=("borough", "complaint_type"),
    key="unique_key",
)
ALERT_SNAPSHOTS = Table(
    "live",
    "alert_snapshots",
    schemas.columns(schemas.columns(snapshot_date=schemas.DATE), schemas.RAW_ALERTS),
    day="snapshot_date",
    cluster=("mode", "alert_type"),
)

REQUEST_EXTRACTS = Table("audit", "request_extracts")
INCIDENT_EXTRACTS = Table("audit", "incident_extracts")
ALERT_EXTRACTS = Table("audit", "alert_extracts")
CENSUS_VINTAGES = Table("audit", "census_vintages")
CROSSWALK_VINTAGES = Table("audit", "crosswalk_vintages")
INCIDENT_CHANGES = Table("audit", "incident_changes")
UNCOUNTED_REQUESTS = Table(
    "audit", "uncounted_requests", schemas.UNCOUNTED_REQUESTS, day="batch_id"
)
TABLE_PROFILES = Table("audit", "table_profiles")
NOT_NULL_CHECKS = Table("audit", "not_null_checks")
UNIQUE_CHECKS = Table("audit", "unique_checks")

BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
