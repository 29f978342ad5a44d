"""Clean raw transit alerts: explode by route, map routes to boroughs and weight the disruption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_trunc,
    explode,
    lit,
    lower,
    regexp_extract,
    rtrim,
    split,
    to_date,
    upper,
    when,
)

from civicspark import city, schemas
from civicspark.functions.choices import first_match, lookup
from civicspark.functions.text import contains_any, default_if_empty, strip
from civicspark.operators.relational import (
    deduplicate_by_key,
    deduplicate_and_partition_by_day,
)
from civicspark.sources.alert_feeds import DEFAULT_ALERT_TYPE

# Disruption weights. The first rule whose column contains one of its terms applies, ignoring case.
WEIGHT_RULES = (
    ("alert_type", ("delay",), 8),
    ("alert_type", ("planned",), 3),
    ("alert_type", ("service change",), 6),
    ("header_text", ("suspended", "no train", "no bus"), 10),
)
DEFAULT_WEIGHT = 5


def alert_routes(raw: DataFrame) -> DataFrame:
    """Explode alerts with a non-null id into one row per listed route, as ``route_id``.

    Numbered subway express routes, such as 6X, are normalized to their base line.
    """
    route = col("route_id")
    is_express = (
        (col("mode") == "subway") & route.endswith("X") & route.rlike(r"^[0-9]+X\z")
    )
    return (
        raw.filter(col("alert_id").isNotNull())
        .withColumn("route_id", explode(split("route_ids", ",")))
        .withColumn("route_id", strip(route))
        .filter(route != "")
        .withColumn(
            "route_id", when(is_express, rtrim(route, lit("X"))).otherwise(route)
        )
    )


def route_boroughs(mode: Column, route: Column) -> Column:
    """Return the array of boroughs that a route serves. Unknown routes default to citywide."""
    boroughs_by_route: dict[str, list[str]] = {}
    for borough, routes in city.SUBWAY_ROUTES.items():
        for name in routes:
            boroughs_by_route.setdefault(name, []).append(borough)
    subway = lookup(
        route,
        {name: ",".join(boroughs) for name, boroughs in boroughs_by_route.items()},
    )
    bus = lookup(regexp_extract(upper(route), "^[A-Z]*", 0), city.BUS_PREFIXES)
    matched_boroughs = when(mode == "subway", subway).when(mode == "bus", bus)
    return split(coalesce(matched_boroughs, lit(city.CITYWIDE)), ",")


def alert_route_boroughs(raw: DataFrame) -> DataFrame:
    """Count distinct alerts per route, with one row for each borough the route serves."""
    route_counts = (
        alert_routes(raw)
        .groupBy("mode", "route_id")
        .agg(count_distinct("alert_id").alias("alert_count"))
    )
    return _explode_boroughs(route_counts).select(
        "mode", "route_id", "borough_hint", "alert_count"
    )


def clean_alerts(raw: DataFrame, by_day: bool = False) -> DataFrame:
    """Return one weighted row per snapshot day, alert, route and borough.

    Deduplication keeps the latest update, breaking ties by latest poll and then by greatest row.
    Boroughs are derived from the route, so they are exploded after the shuffle to keep it small.
    With ``by_day``, the output is partitioned for writing to daily partition directories.
    """
    routes = alert_routes(raw).withColumn("snapshot_date", to_date("snapshot_ts"))
    keys = ["snapshot_date", "mode", "alert_id", "route_id"]
    order_by = ["updated_at_ts", *schemas.RAW_ALERTS.names]
    if by_day:
        latest = deduplicate_and_partition_by_day(routes, keys, order_by, "snapshot_ts")
    else:
        latest = deduplicate_by_key(routes, keys, order_by)
    weight = first_match(
        (
            (contains_any(lower(name), terms), value)
            for name, terms, value in WEIGHT_RULES
        ),
        DEFAULT_WEIGHT,
    )
    normalized = latest.withColumn(
        "alert_type", default_if_empty(strip("alert_type"), DEFAULT_ALERT_TYPE)
    )
    weighted = normalized.withColumn("alert_weight", weight.cast("long"))
    return _explode_boroughs(weighted).select(*schemas.CLEAN_ALERTS.names)


def filter_latest_alert_day(raw: DataFrame) -> DataFrame:
    """Filter to the raw rows needed for the latest day of clean alerts.

    Days are cleaned independently, so a report on the latest day need not shuffle the others.
    """
    valid_df = raw.filter(
        col("alert_id").isNotNull() & col("route_ids").rlike(r"(?U)[^,\s]")
    )
    latest_day_start = valid_df.select(date_trunc("day", F.max("snapshot_ts")))
    return raw.filter(col("snapshot_ts") >= latest_day_start.scalar())


def _explode_boroughs(routes: DataFrame) -> DataFrame:
    boroughs = route_boroughs(col("mode"), col("route_id"))
    return routes.withColumn("borough_hint", explode(boroughs))
