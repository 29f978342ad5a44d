"""Prepare incident map data: a deterministic sample, points with links, and offense families."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from civicspark import city
from civicspark.functions.choices import first_match
from civicspark.functions.numbers import stable_hash
from civicspark.functions.text import contains_any, percent_encode
from civicspark.operators.relational import require_between

# Keywords used to classify offenses into families. The first matching family takes precedence.
FAMILY_KEYWORDS = {
    "ROBBERY": ("ROBBERY",),
    "FORGERY": ("FORGERY", "FRAUD"),
    "THEFT": ("LARCENY", "THEFT", "BURGLARY", "STOLEN"),
    "ASSAULT": ("ASSAULT",),
    "DRUGS": ("DRUG", "CONTROLLED SUBSTANCE"),
}

# Offense families in map legend order, which is also the tie-break order.
FAMILIES = ("ROBBERY", "THEFT", "FORGERY", "ASSAULT", "DRUGS", "OTHER")

DATA_PORTAL = "https://data.example/"
MAP_LINK = "https://www.google.com/maps/search/?api=1&query="
STREET_VIEW_LINK = "https://www.google.com/maps/@?api=1&map_action=pano&viewpoint="

POINT_COLUMNS = (
    "complaint_id",
    "source_dataset",
    "complaint_date",
    "borough",
    "law_category",
    "offense_description",
    "premise_type",
    "latitude",
    "longitude",
)


def offense_family(offense: Column) -> Column:
    """Map a cleaned offense description to its family, or ``OTHER`` if null or unmatched."""
    rules = (
        (contains_any(offense, keywords), family)
        for family, keywords in FAMILY_KEYWORDS.items()
    )
    return first_match(rules, "OTHER")


def deterministic_sample(incidents: DataFrame, size: int = 1500) -> DataFrame:
    """Return the ``size`` incidents with the lowest ID hashes.

    This keeps map points stable across runs, and a larger sample is a superset of a smaller one.
    """
    require_between("size", size, 1, 5000)
    sample_hash = stable_hash("complaint_id").alias("sample_hash")
    hashed = incidents.select("complaint_id", sample_hash, *POINT_COLUMNS[1:])
    return hashed.orderBy("sample_hash", "complaint_id").limit(size)


def filter_mappable(
    incidents: DataFrame,
    law_categories: Sequence[str] = city.LAW_CATEGORIES,
    focus: str | None = None,
) -> DataFrame:
    """Filter incidents to ``law_categories`` in the five boroughs and add ``offense_family``.

    ``focus`` restricts the result to one borough, and is ignored if it is not a valid borough name.
    """
    focus = (focus or "").strip().upper()
    boroughs = [focus] if focus in city.BOROUGHS else list(city.BOROUGHS)
    categories = [name.strip().upper() for name in law_categories]
    filtered = incidents.filter(
        col("borough").isin(boroughs) & col("law_category").isin(categories)
    )
    return filtered.withColumn(
        "offense_family", offense_family(col("offense_description"))
    )


def with_links(points: DataFrame, portal_url: str = DATA_PORTAL) -> DataFrame:
    """Add links to each incident's published record, to a map and to a street view."""
    dataset = when(col("source_dataset") == "ytd", "ytd").otherwise("historic")
    query = concat(lit(".json?cmplnt_num="), percent_encode("complaint_id"))
    coordinates = concat_ws(",", "latitude", "longitude")
    return points.withColumns(
        {
            "record_url": concat(lit(portal_url), dataset, query),
            "map_url": concat(lit(MAP_LINK), coordinates),
            "street_view_url": concat(lit(STREET_VIEW_LINK), coordinates),
        }
    )


def family_summary(points: DataFrame) -> DataFrame:
    """Return daily counts for all six families, with a top-family flag and the day's felony count.

    Expects the output of ``filter_mappable``.
    """
    family_counts = array(
        *[count_if(col("offense_family") == family) for family in FAMILIES]
    )
    daily_counts = points.groupBy("complaint_date").agg(
        family_counts.alias("counts"),
        count_if(col("law_category") == "FELONY").alias("day_felony_count"),
    )
    top_position = array_position("counts", array_max("counts")) - 1
    return daily_counts.select(
        "*", posexplode("counts").alias("position", "crime_count")
    ).select(
        "complaint_date",
        get(lit(list(FAMILIES)), "position").alias("offense_family"),
        "crime_count",
        (col("position") == top_position).alias("is_top"),
        "day_felony_count",
    )
