"""The area index: one score per borough from street signals, incidents and transit alerts.

Scores are min-max scaled to the range 38 to 96. They compare boroughs on a given day and are not
an absolute measure of safety.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    date_sub,
    desc,
    explode,
    format_string,
    get,
    lit,
    sequence,
    try_divide,
    unix_date,
)

from civicspark import city
from civicspark.functions.choices import first_match, lookup
from civicspark.functions.numbers import (
    half_up,
    round_to_hundredths,
    stable_hash,
    total,
)
from civicspark.operators import area_components as parts
from civicspark.operators.relational import (
    filter_by_borough,
    over_global_window,
    rank_rows,
    require_between,
    union_by_name,
)

MIN_SCORE = 38
MAX_SCORE = 96

# When all boroughs tie, each gets a deterministic fallback score from this range.
LEVEL_SCORES = range(58, 67)

# Minimum score for each band.
BANDS = {"HIGH": 82, "ELEVATED": 62, "MODERATE": 38}

# Index of the ranked category each borough features, varied so they don't all feature noise.
FEATURED_POSITION = {
    "BROOKLYN": 0,
    "MANHATTAN": 1,
    "QUEENS": 2,
    "BRONX": 3,
    "STATEN ISLAND": 4,
}

CATEGORY_PHRASES = {
    "noise": "Residents report noise",
    "parking": "Residents report blocked or misused parking",
    "lights_and_signals": "Residents report faulty lights and signals",
    "grime": "Residents report litter and pests",
    "street_condition": "Residents report damaged streets and sidewalks",
    "public_space": "Residents ask for outreach in public spaces",
}
NO_CATEGORY_PHRASE = "No recent street reports"
STAMPS = (
    "AREA UPDATE",
    "DAILY SUMMARY",
    "LOCAL CONDITIONS",
    "STREET REPORT",
    "BOROUGH BRIEF",
)
ADVICE = (
    ("Street reports on the latest day: %d.", "street_signal_count_24h"),
    ("Street reports in the last seven days: %d.", "street_signal_count_7d"),
    (
        "Check your connections before leaving. Transit alerts: %d.",
        "transit_alert_count",
    ),
    ("Allow for detours. Transit routes with an alert: %d.", "affected_route_count"),
    (
        "Plan the way home. Late-night incidents in 90 days: %d.",
        "late_night_crime_count_90d",
    ),
)

COMPONENT_SCORES = (
    "street_signal_score",
    "crime_volume_score",
    "late_night_score",
    "transit_score",
)
_MEASURES = (
    "street_signal_count_24h",
    "street_signal_count_7d",
    "avg_spike_ratio",
    "open_ratio",
    "crime_count_90d",
    "late_night_crime_count_90d",
    "transit_alert_count",
    "subway_alert_count",
    "bus_alert_count",
    "affected_route_count",
    *COMPONENT_SCORES,
)
INDEX_COLUMNS = (
    "borough",
    "latest_signal_day",
    "latest_crime_day",
    "latest_alert_day",
    *_MEASURES,
    "raw_score",
    "area_score",
)
LABEL_COLUMNS = (
    "band",
    "top_signal_category",
    "top_signal_count",
    "top_signal_spike_ratio",
    "top_complaint_type",
    "top_descriptor",
    "top_incident_zip",
    "stamp_index",
    "advice_index",
)


def area_index(
    signals: DataFrame, incidents: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return one row per borough present in any of the three cleaned sources.

    The output has the ``INDEX_COLUMNS``, followed by the borough's ranked signal categories and
    its top transit alert. Measures default to 0 when their source has no data for the borough.
    """
    components = union_by_name(
        [
            parts.signal_borough_rollup(parts.signal_category_stats(signals)),
            parts.incident_pressure(incidents),
            parts.transit_rollup(alerts),
        ]
    )
    detail_cols = [
        name for name in components.columns if name not in ("borough", *_MEASURES)
    ]
    borough_stats = (
        components.groupBy("borough")
        .agg(
            *[total(name).alias(name) for name in _MEASURES],
            *[F.max(name).alias(name) for name in detail_cols],
        )
        .withColumn("latest_signal_day", over_global_window(F.max("latest_signal_day")))
    )
    return _with_index_scores(borough_stats).select(
        *dict.fromkeys([*INDEX_COLUMNS, *detail_cols])
    )


def area_index_history(
    signals: DataFrame, incidents: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Compute point-in-time index scores for every day in the sources' date range.

    Each component is scored once per day on which its source has data, then forward-filled until
    the source's next such day. This avoids rescanning the events for each day.
    """
    street_scores = parts.signal_borough_rollup(
        parts.signal_category_stats(signals, every_day=True)
    )
    components_by_date_col = {
        "latest_signal_day": street_scores,
        "latest_crime_day": parts.incident_pressure(incidents, every_day=True),
        "latest_alert_day": parts.daily_transit(alerts),
    }
    scores = union_by_name(
        df.withColumns({"source": lit(date_col), "scored_on": col(date_col)})
        for date_col, df in components_by_date_col.items()
    ).select("source", "scored_on", "borough", *COMPONENT_SCORES)

    later_days_window = (
        Window.partitionBy("source")
        .orderBy(unix_date("scored_on").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    valid_to = coalesce(
        date_sub(F.min("scored_on").over(later_days_window), 1),
        over_global_window(F.max("scored_on")),
    )
    # Citywide alerts count toward no borough, but a citywide-only day still expires prior scores.
    is_citywide = col("transit_score").isNotNull() & (col("borough") == city.CITYWIDE)
    borough_stats = (
        scores.withColumn("until", valid_to)
        .filter(~is_citywide)
        .repartition("scored_on", "borough")
        .withColumn("index_date", explode(sequence("scored_on", "until")))
        .groupBy("index_date", "borough")
        .agg(*[total(name).alias(name) for name in COMPONENT_SCORES])
    )
    return _with_index_scores(borough_stats, "index_date")


def area_labels(index: DataFrame) -> DataFrame:
    """Add a band, a featured signal and display text to each borough in the index.

    Stamp and advice are selected by a hash of borough and day, so they vary but are reproducible.
    """
    featured_index = lookup("borough", FEATURED_POSITION, default=0) % array_size(
        "categories"
    )
    featured = col("featured")
    day = coalesce(col("latest_signal_day").cast("string"), lit("none"))
    seed = concat("borough", day)
    band_rules = (
        (col("area_score") >= min_score, band) for band, min_score in BANDS.items()
    )
    label_exprs = {
        "band": first_match(band_rules, "LOW"),
        "top_signal_category": featured.signal_category,
        "top_signal_count": featured.latest_count,
        "top_signal_spike_ratio": round_to_hundredths(featured.spike_ratio),
        "top_complaint_type": featured.example_complaint_type,
        "top_descriptor": featured.example_descriptor,
        "top_incident_zip": featured.example_incident_zip,
        "stamp_index": stable_hash(seed) % len(STAMPS),
        "advice_index": stable_hash(concat(lit("advice-"), seed)) % len(ADVICE),
    }
    advice = array(
        *[format_string(template, count_col) for template, count_col in ADVICE]
    )
    text_exprs = {
        "signal_phrase": lookup(
            "top_signal_category", CATEGORY_PHRASES, NO_CATEGORY_PHRASE
        ),
        "stamp": get(lit(list(STAMPS)), col("stamp_index").cast("int")),
        "advice": get(advice, col("advice_index").cast("int")),
    }
    return (
        index.withColumn("featured", get("categories", featured_index))
        .withColumns(label_exprs)
        .withColumns(text_exprs)
        .drop("categories", "featured")
    )


def area_rankings(
    labeled_index: DataFrame, limit: int = 10, borough: str | None = None
) -> DataFrame:
    """Return the highest-scoring boroughs, optionally filtered to a single ``borough``."""
    require_between("limit", limit, 1, 25)
    filtered = filter_by_borough(labeled_index, borough).select(
        "borough",
        "area_score",
        "street_signal_count_24h",
        "band",
        "top_signal_category",
        "top_transit_route",
        "top_transit_alert_type",
    )
    sort_keys = [desc("area_score"), desc("street_signal_count_24h"), "borough"]
    return rank_rows(filtered, sort_keys, limit)


def _with_index_scores(borough_stats: DataFrame, *partition_cols: str) -> DataFrame:
    """Sum the component scores and min-max scale the result to the index range."""
    window = Window.partitionBy(*partition_cols)
    raw_score: Column = col("raw_score")
    low = F.min(raw_score).over(window)
    high = F.max(raw_score).over(window)
    scaled_score = MIN_SCORE + (MAX_SCORE - MIN_SCORE) * try_divide(
        raw_score - low, high - low
    )
    fallback_score = LEVEL_SCORES.start + stable_hash("borough") % len(LEVEL_SCORES)
    scored = borough_stats.withColumn("raw_score", sum(map(col, COMPONENT_SCORES)))
    return scored.withColumn(
        "area_score", coalesce(half_up(scaled_score), fallback_score)
    )
