"""Area index components: per-borough scores from street signals, incidents and alerts.

The sources lag by different amounts, so each ends its window on its own latest day. Events are
pre-aggregated to daily counts to keep downstream steps small. With ``every_day``, a component
is scored as of each day on which its source has data, not just the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from civicspark import city
from civicspark.functions.choices import lookup
from civicspark.functions.numbers import (
    clamp_upper,
    half_up,
    round_to_hundredths,
    total,
)
from civicspark.operators.relational import over_global_window

SIGNAL_DAYS = 28
INCIDENT_DAYS = 90
LATE_NIGHT_HOURS = (20, 21, 22, 23, 0, 1, 2, 3)

# Category score coefficients for the weighted latest-day count, the spike ratio (latest day over
# daily mean) and the share of open requests.
VOLUME_POINTS = 1.8
SPIKE_POINTS = 5
OPEN_POINTS = 10

# Upper bound for each score component.
MAX_SPIKE_SCORE = 18
MAX_CATEGORY_SCORE = 50
MAX_STREET_SCORE = 45
MAX_VOLUME_SCORE = 28
MAX_LATE_NIGHT_SCORE = 10
MAX_TRANSIT_SCORE = 20

# Columns this module reads from the street signals and the incident fact table.
SIGNAL_COLUMNS = (
    "unique_key",
    "signal_date",
    "borough",
    "incident_zip",
    "complaint_type",
    "descriptor",
    "signal_category",
    "signal_weight",
    "is_open",
)
INCIDENT_COLUMNS = ("complaint_date", "complaint_hour", "borough")

_EXAMPLE_COLUMNS = ("complaint_type", "descriptor", "incident_zip")


def signal_category_stats(signals: DataFrame, every_day: bool = False) -> DataFrame:
    """Score each borough's categories by latest-day volume, spike and share of open requests.

    The spike ratio compares the latest day with the 28-day mean, which divides by 28 even if the
    history is shorter.
    """
    daily_counts = signals.groupBy(
        col("signal_date").alias("day"), "borough", "signal_category"
    ).agg(
        count("*").alias("signals"),
        count_if("is_open").alias("open"),
        F.max("signal_weight").alias("weight"),
        F.max(struct("signal_date", "unique_key", *_EXAMPLE_COLUMNS)).alias("example"),
    )
    window_stats = (
        _explode_windows(daily_counts, SIGNAL_DAYS, "latest_signal_day", every_day)
        .groupBy("latest_signal_day", "borough", "signal_category")
        .agg(
            total("signals", where=col("age") == 0).alias("latest_count"),
            total("signals", where=col("age") < 7).alias("count_7d"),
            F.sum("signals").alias("count_28d"),
            (F.sum("signals") / SIGNAL_DAYS).alias("avg_daily_28d"),
            (F.sum("open") / F.sum("signals")).alias("open_ratio"),
            F.max("weight").alias("weight"),
            F.max("example").alias("example"),
        )
    )
    weighted_count = col("latest_count") * col("weight")
    spike_ratio = col("latest_count") / col("avg_daily_28d")
    raw_score = (
        VOLUME_POINTS * weighted_count
        + clamp_upper(SPIKE_POINTS * spike_ratio, MAX_SPIKE_SCORE)
        + OPEN_POINTS * col("open_ratio")
    )
    return window_stats.withColumns(
        {
            "weighted_latest_count": weighted_count,
            "spike_ratio": spike_ratio,
            "category_score": clamp_upper(half_up(raw_score), MAX_CATEGORY_SCORE),
            **{f"example_{name}": col("example")[name] for name in _EXAMPLE_COLUMNS},
        }
    ).drop("weight", "example")


def signal_borough_rollup(category_stats: DataFrame) -> DataFrame:
    """Aggregate to one street score per borough, with ``categories`` sorted by descending score."""
    category_struct = struct(
        (-col("category_score")).alias("by_score"),
        (-col("latest_count")).alias("by_count"),
        "signal_category",
        "latest_count",
        "spike_ratio",
        "open_ratio",
        *[f"example_{name}" for name in _EXAMPLE_COLUMNS],
    )
    borough_stats = category_stats.groupBy("latest_signal_day", "borough").agg(
        F.sum("latest_count").alias("street_signal_count_24h"),
        F.sum("count_7d").alias("street_signal_count_7d"),
        clamp_upper(F.sum("category_score"), MAX_STREET_SCORE).alias(
            "street_signal_score"
        ),
        sort_array(collect_list(category_struct)).alias("categories"),
    )
    # Sum in array order so that a mean on a rounding boundary rounds the same way on every run.
    avg_spike_ratio, avg_open_ratio = (
        aggregate(f"categories.{name}", lit(0.0), lambda acc, x: acc + x)
        / size("categories")
        for name in ("spike_ratio", "open_ratio")
    )
    return borough_stats.select(
        "latest_signal_day",
        "borough",
        "street_signal_count_24h",
        "street_signal_count_7d",
        round_to_hundredths(avg_spike_ratio).alias("avg_spike_ratio"),
        round_to_hundredths(avg_open_ratio).alias("open_ratio"),
        "street_signal_score",
        array_join("categories.signal_category", ",").alias("ranked_categories"),
        "categories",
    )


def incident_pressure(incidents: DataFrame, every_day: bool = False) -> DataFrame:
    """Score 90 days of incidents by volume relative to the top borough, and by late-night share."""
    daily_counts = incidents.groupBy(col("complaint_date").alias("day"), "borough").agg(
        count("*").alias("incidents"),
        count_if(col("complaint_hour").isin(*LATE_NIGHT_HOURS)).alias("late_night"),
    )
    window_counts = (
        _explode_windows(daily_counts, INCIDENT_DAYS, "latest_crime_day", every_day)
        .groupBy("borough", "latest_crime_day")
        .agg(
            F.sum("incidents").alias("crime_count_90d"),
            F.sum("late_night").alias("late_night_crime_count_90d"),
        )
    )
    crime_count = col("crime_count_90d")
    late_night_count = col("late_night_crime_count_90d")
    max_crime_count = F.max(crime_count).over(Window.partitionBy("latest_crime_day"))
    return window_counts.withColumns(
        {
            "crime_volume_score": half_up(
                MAX_VOLUME_SCORE * (crime_count / max_crime_count)
            ),
            "late_night_score": half_up(
                MAX_LATE_NIGHT_SCORE * (late_night_count / crime_count)
            ),
        }
    )


def daily_transit(alerts: DataFrame) -> DataFrame:
    """Return alert counts, score and top alert per snapshot day and borough, including citywide.

    The top alert is chosen by mode (subway first), then highest weight, then most recent update.
    """
    mode = col("mode")
    priority_key = struct(
        lookup(mode, {"subway": 0, "bus": 1}, default=2),
        -col("alert_weight"),
        col("updated_at_ts").isNull(),
        -unix_micros("updated_at_ts"),
        "alert_id",
        "route_id",
        "mode",
        "alert_type",
        "header_text",
    )
    top_alert = F.min(priority_key)
    keys = col("borough_hint").alias("borough"), col("snapshot_date").alias(
        "latest_alert_day"
    )
    return alerts.groupBy(*keys).agg(
        count_distinct("alert_id").alias("transit_alert_count"),
        count_distinct(when(mode == "subway", col("alert_id"))).alias(
            "subway_alert_count"
        ),
        count_distinct(when(mode == "bus", col("alert_id"))).alias("bus_alert_count"),
        count_distinct("route_id").alias("affected_route_count"),
        clamp_upper(half_up(F.sum("alert_weight") / 2), MAX_TRANSIT_SCORE).alias(
            "transit_score"
        ),
        top_alert.mode.alias("top_transit_mode"),
        top_alert.route_id.alias("top_transit_route"),
        top_alert.alert_type.alias("top_transit_alert_type"),
        top_alert.header_text.alias("top_transit_header"),
    )


def transit_rollup(alerts: DataFrame) -> DataFrame:
    """Return the non-citywide rows of ``daily_transit`` for the latest day with any alert."""
    is_latest = col("latest_alert_day") == over_global_window(F.max("latest_alert_day"))
    return (
        daily_transit(alerts)
        .withColumn("is_latest", is_latest)
        .filter(col("is_latest") & (col("borough") != city.CITYWIDE))
        .drop("is_latest")
    )


def _explode_windows(
    daily_counts: DataFrame, length: int, end: str, every_day: bool
) -> DataFrame:
    """Emit each daily row once per window containing it, with window ``end`` and row ``age``."""
    if not every_day:
        windowed = daily_counts.withColumn(end, over_global_window(F.max("day")))
        return windowed.withColumn("age", datediff(end, "day")).filter(
            col("age") < length
        )
    windowed = daily_counts.withColumn(
        "age", explode(sequence(lit(0), lit(length - 1)))
    )
    windowed = windowed.withColumn(end, date_add("day", "age"))
    end_date_has_data = F.min("age").over(Window.partitionBy(end)) == 0
    return windowed.withColumn("ends_on_data", end_date_has_data).filter("ends_on_data")
