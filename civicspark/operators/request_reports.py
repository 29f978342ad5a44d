"""Reports built from the request fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, lower

from civicspark.days import DayRange
from civicspark.functions.numbers import total
from civicspark.operators.marts import request_volume_daily
from civicspark.operators.relational import (
    count_by,
    rank_rows,
    require_between,
    union_by_name,
)

MIN_ADDRESS_LENGTH = 3


def count_by_section(requests: DataFrame, window: DayRange) -> DataFrame:
    """Count requests in the window by borough, by day and by type in a single pass."""
    volumes = request_volume_daily(
        requests.filter(window.covers("complaint_created_date"))
    )
    labels = volumes.select(
        "complaint_count",
        "borough",
        col("complaint_created_date").cast("string").alias("day"),
        col("complaint_type").alias("top_type"),
    )
    return (
        labels.unpivot("complaint_count", None, "section", "label")
        .filter(col("label").isNotNull())
        .groupBy("section", "label")
        .agg(F.sum("complaint_count").alias("complaint_count"))
    )


def build_overview(sections: DataFrame, source: str, top: int = 8) -> DataFrame:
    """Build the dashboard's total, borough, day and top-type rows from ``count_by_section``."""
    require_between("top", top, 1, 25)
    section = col("section")
    total_row = sections.select(
        lit("total").alias("section"),
        lit("all").alias("label"),
        total("complaint_count", where=section == "day").alias("complaint_count"),
    )
    sorted_types = sections.filter(section == "top_type").orderBy(
        desc("complaint_count"), "label"
    )
    overview = union_by_name(
        [total_row, sections.filter(section != "top_type"), sorted_types.limit(top)]
    )
    return overview.select(
        "section", "label", lit(source).alias("source"), "complaint_count"
    )


def compute_type_trend(
    requests: DataFrame, borough: str, window: DayRange
) -> DataFrame:
    """Count one borough's requests in the window by day and type."""
    condition = (col("borough") == borough.upper()) & window.covers(
        "complaint_created_date"
    )
    keys = ["complaint_created_date", "complaint_type"]
    return count_by(requests.filter(condition), keys, "complaint_count")


def compare_boroughs(requests: DataFrame, left: str, right: str) -> DataFrame:
    """Compare all-time request volume and mean resolution time for two boroughs."""
    return (
        requests.filter(col("borough").isin(left.upper(), right.upper()))
        .groupBy("borough")
        .agg(
            count("*").alias("complaints"),
            avg("resolution_hours").alias("avg_resolution_hours"),
        )
    )


def busiest_boroughs(requests: DataFrame, limit: int = 20) -> DataFrame:
    """Rank boroughs by all-time request count."""
    require_between("limit", limit, 1, 100)
    volumes = count_by(requests, ["borough"], "complaints")
    return rank_rows(volumes, [desc("complaints"), "borough"], limit)


def is_at(address: str) -> Column:
    """Return a case-insensitive street address predicate for raw or cleaned requests."""
    if len(address) < MIN_ADDRESS_LENGTH:
        raise ValueError(f"an address has at least {MIN_ADDRESS_LENGTH} characters")
    return lower("incident_address") == lower(lit(address))


def address_lookup(requests: DataFrame, address: str, limit: int = 50) -> DataFrame:
    """Return the most frequent request types at a street address."""
    keys = ["incident_address", "borough", "complaint_type"]
    counts = count_by(requests.filter(is_at(address)), keys, "complaint_count")
    return rank_rows(counts, [desc("complaint_count"), *keys], limit)
