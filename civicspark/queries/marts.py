"""Queries for the cleaned, fact, dimension and aggregate tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicspark import schemas
from civicspark.operators import alerts, demographics, marts, requests
from civicspark.queries.dataset import NOW, Dataset
from civicspark.sources.csv_files import parse_csv_bodies, cast_to_schema
from civicspark.warehouse import Warehouse, tables


def staged_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Select the type, time and location columns of the raw requests without cleaning them."""
    return requests.stage_requests(Dataset(spark, folder).raw(tables.RAW_REQUESTS))


def request_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return one cleaned row per service request."""
    return Warehouse.scratch(spark).publish(
        tables.REQUEST_FACT, Dataset(spark, folder).requests()
    )


def incident_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return one cleaned row per police complaint within the city."""
    incidents = Dataset(spark, folder).incidents()
    return Warehouse.scratch(spark).publish(tables.INCIDENT_FACT, incidents)


def street_signals(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Publish and return the requests in the six street-signal categories."""
    signals = Dataset(spark, folder, now).signals()
    return Warehouse.scratch(spark).publish(tables.STREET_SIGNALS, signals)


def clean_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return one weighted row per day, transit alert, route and borough."""
    return Warehouse.scratch(spark).publish(
        tables.CLEAN_ALERTS, Dataset(spark, folder).alerts()
    )


def alert_route_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """Count alerts per route, with one row for each borough the route serves."""
    return alerts.alert_route_boroughs(Dataset(spark, folder).raw(tables.RAW_ALERTS))


def clean_census(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the census tracts with codes padded and sentinel values removed."""
    return Warehouse.scratch(spark).publish(
        tables.CLEAN_CENSUS, Dataset(spark, folder).census()
    )


def clean_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the crosswalk with readable names and padded codes."""
    crosswalk = Dataset(spark, folder).crosswalk()
    return Warehouse.scratch(spark).publish(tables.CLEAN_CROSSWALK, crosswalk)


def dim_building(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the building dimension: every tax lot with a request."""
    tax_lots = marts.dim_building(Dataset(spark, folder).requests("bbl", "bin"))
    return Warehouse.scratch(spark).publish(tables.DIM_BUILDING, tax_lots)


def dim_request_type(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the request type dimension."""
    request_types = marts.dim_request_type(
        Dataset(spark, folder).requests("complaint_type")
    )
    return Warehouse.scratch(spark).publish(tables.DIM_REQUEST_TYPE, request_types)


def dim_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the geography dimension: distinct borough and ZIP code pairs."""
    borough_zips = marts.dim_geo(
        Dataset(spark, folder).requests("borough", "incident_zip")
    )
    return Warehouse.scratch(spark).publish(tables.DIM_GEO, borough_zips)


def request_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests by day, borough and type."""
    return marts.request_volume_daily(
        Dataset(spark, folder).requests(*marts.REQUEST_VOLUME_KEYS)
    )


def incidents_by_borough_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents by day, borough, law category and offense."""
    return marts.incidents_by_borough_day(
        Dataset(spark, folder).incidents(*marts.BOROUGH_DAY_KEYS)
    )


def incidents_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents by hour of day, borough and law category."""
    return marts.incidents_by_hour(Dataset(spark, folder).incidents(*marts.HOUR_KEYS))


def offense_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents by offense, law category and borough."""
    return marts.offense_totals(Dataset(spark, folder).incidents(*marts.OFFENSE_KEYS))


def neighborhood_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return census data aggregated by neighborhood."""
    neighborhoods = Dataset(spark, folder).neighborhoods()
    return Warehouse.scratch(spark).publish(tables.NEIGHBORHOODS, neighborhoods)


def borough_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return population, poverty, tenure, education, income and rent per borough."""
    return Dataset(spark, folder).boroughs()


def borough_income_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return income and rent per borough in whole dollars."""
    return demographics.borough_income_preview(Dataset(spark, folder).neighborhoods())


def list_neighborhoods(spark: SparkSession, folder: str, limit: int = 500) -> DataFrame:
    """List neighborhoods by borough and name, flagging the top 25 by income."""
    return demographics.list_neighborhoods(
        Dataset(spark, folder).neighborhoods(), limit
    )


def building_request_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize requests per tax lot and join the building attributes."""
    data = Dataset(spark, folder)
    building_schema = StructType(
        [schemas.BUILDINGS[name] for name in ("bbl", "unitsres", "yearbuilt")]
    )
    buildings = data.published(tables.BUILDINGS) or parse_csv_bodies(
        data.documents("building_files"), only=building_schema.names
    )
    fact = data.requests("bbl", "complaint_type", "resolution_hours")
    return marts.building_request_profile(
        fact, cast_to_schema(buildings, building_schema)
    )
