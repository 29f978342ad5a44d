"""Dimension and aggregate tables built from the request and incident fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, when

from civicspark.operators.relational import count_by

REQUEST_VOLUME_KEYS = ("complaint_created_date", "borough", "complaint_type")
BOROUGH_DAY_KEYS = ("complaint_date", "borough", "law_category", "offense_description")
HOUR_KEYS = ("complaint_hour", "borough", "law_category")
OFFENSE_KEYS = ("offense_description", "law_category", "borough")


def dim_building(requests: DataFrame) -> DataFrame:
    """Return the distinct tax lot and building ID pairs of requests that have a tax lot."""
    return requests.filter(col("bbl").isNotNull()).select("bbl", "bin").distinct()


def dim_request_type(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null request types."""
    return requests.select("complaint_type").dropna().distinct()


def dim_geo(requests: DataFrame) -> DataFrame:
    """Return the distinct borough and ZIP code pairs, including null ZIP codes."""
    return requests.select("borough", "incident_zip").distinct()


def request_volume_daily(requests: DataFrame) -> DataFrame:
    """Count requests by day, borough and type."""
    return count_by(requests, REQUEST_VOLUME_KEYS, "complaint_count")


def incidents_by_borough_day(incidents: DataFrame) -> DataFrame:
    """Count incidents by day, borough, law category and offense."""
    return count_by(incidents, BOROUGH_DAY_KEYS, "crime_count")


def incidents_by_hour(incidents: DataFrame) -> DataFrame:
    """Return all-time incident counts by hour of day, borough and law category."""
    return count_by(incidents, HOUR_KEYS, "crime_count")


def offense_totals(incidents: DataFrame) -> DataFrame:
    """Return all-time incident counts by offense, law category and borough."""
    return count_by(incidents, OFFENSE_KEYS, "crime_count")


def building_request_profile(requests: DataFrame, buildings: DataFrame) -> DataFrame:
    """Return each tax lot's request count, top type, mean resolution time, units and year built.

    Both sides are aggregated to one row per lot before the join, which avoids skew from
    high-volume lots and fan-out from duplicate building rows.
    """
    per_type = (
        requests.filter(col("bbl").isNotNull())
        .groupBy("bbl", "complaint_type")
        .agg(
            count("*").alias("requests"),
            count("resolution_hours").alias("closed"),
            F.sum("resolution_hours").alias("hours"),
        )
    )
    sort_key = struct(-col("requests"), "complaint_type")
    top_type = F.min(when(col("complaint_type").isNotNull(), sort_key))
    per_lot = per_type.groupBy("bbl").agg(
        F.sum("requests").alias("complaint_count"),
        top_type.complaint_type.alias("top_complaint_type"),
        try_divide(F.sum("hours"), F.sum("closed")).alias("avg_resolution_hours"),
    )
    attributes = buildings.groupBy(col("bbl").cast("string").alias("lot")).agg(
        F.max("unitsres").alias("unitsres"), F.max("yearbuilt").alias("yearbuilt")
    )
    unit_count = col("unitsres")
    return per_lot.join(attributes, col("bbl") == col("lot"), "left").select(
        *per_lot.columns,
        col("lot").isNotNull().alias("has_attributes"),
        "unitsres",
        "yearbuilt",
        when(unit_count > 0, col("complaint_count") / unit_count).alias(
            "complaints_per_unit"
        ),
    )
