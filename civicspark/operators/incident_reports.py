"""Reports for the incident dashboard.

Reports read the output of ``daily_counts``, so one scan of the incident fact can serve them all.
Each report aggregates its entire input; callers filter the counts to the reporting window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    date_sub,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from civicspark import city, schemas
from civicspark.functions.choices import first_match
from civicspark.functions.numbers import total
from civicspark.functions.times import weekday
from civicspark.operators.relational import (
    count_by,
    over_global_window,
    rank_rows,
    rank_within_groups,
    require_between,
    union_by_name,
)

DIMENSIONS = (
    "complaint_hour",
    "borough",
    "law_category",
    "offense_description",
    "offense_label",
)

# The offense label is the first non-null value among these columns.
LABEL_SOURCES = (
    "offense_description",
    "internal_classification_description",
    "law_category",
)

# Offense labels that are too vague to use as the dashboard's lead metric.
VAGUE_LABELS = ("UNSPECIFIED", "NULL", "(NULL)", "UNKNOWN")

ALL_EVENTS = "All events"

# Lower bound on index values, so that every borough's bar is visible.
MIN_INDEX = 8.0


def daily_counts(
    incidents: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count incidents by ``complaint_date`` and the given dimensions, as ``crime_count``."""
    label = coalesce(*LABEL_SOURCES, lit("UNSPECIFIED")).alias("offense_label")
    keys = [label if name == "offense_label" else name for name in dimensions]
    return count_by(incidents, ["complaint_date", *keys], "crime_count")


def required_columns(dimensions: Sequence[str]) -> list[str]:
    """Return the incident fact columns that ``daily_counts`` reads for the given dimensions."""
    sources = [
        LABEL_SOURCES if name == "offense_label" else [name] for name in dimensions
    ]
    return sorted({"complaint_date"}.union(*sources))


def overview(counts: DataFrame) -> DataFrame:
    """Aggregate counts overall and by borough, law category, day and weekday-hour.

    Results cover each borough and the ``all`` scope, whose total is included even when it is 0.
    """
    labels = counts.select(
        explode(array(lit("all"), "borough")).alias("scope"),
        "crime_count",
        lit("all").alias("total"),
        "borough",
        "law_category",
        col("complaint_date").cast("string").alias("day"),
        concat_ws("-", weekday("complaint_date"), "complaint_hour").alias(
            "weekday_hour"
        ),
    )
    unpivoted = labels.unpivot(
        ["scope", "crime_count"], None, "section", "label"
    ).dropna()
    zero_total = counts.sparkSession.sql(
        "SELECT 'all' AS scope, 'total' AS section, 'all' AS label, 0L AS crime_count"
    )
    return _sum_counts_by(
        unpivoted.unionByName(zero_total), "scope", "section", "label"
    )


def daily_top_offenses(counts: DataFrame, top: int = 5) -> DataFrame:
    """Return each day's total and top offenses; days with no offense description get rank 0."""
    offenses = _sum_counts_by(
        counts, col("complaint_date").alias("day"), "offense_description"
    )
    daily_totals = offenses.groupBy("day").agg(F.sum("crime_count").alias("day_count"))
    order_by = [desc("crime_count"), "offense_description"]
    ranked_offenses = rank_within_groups(offenses.dropna(), ["day"], order_by, top)
    return daily_totals.join(ranked_offenses, "day", "left").select(
        "day",
        zeroifnull("rank").alias("offense_rank"),
        "day_count",
        "offense_description",
        col("crime_count").alias("offense_count"),
    )


def leading_offenses(counts: DataFrame, top: int = 10) -> DataFrame:
    """Return the most frequent pairs of offense label and law category."""
    require_between("top", top, 1, 25)
    keys = ["offense_label", "law_category"]
    return rank_rows(_sum_counts_by(counts, *keys), [desc("crime_count"), *keys], top)


def top_offenses(counts: DataFrame, latest_day: DataFrame, top: int = 10) -> DataFrame:
    """Return the top offenses for the full window and for the latest day."""
    return union_by_name(
        leading_offenses(df, top).select(lit(period).alias("period"), "*")
        for period, df in {"window": counts, "latest_day": latest_day}.items()
    )


def hourly_profile(counts: DataFrame) -> DataFrame:
    """Count incidents by hour of day and law category."""
    return _sum_counts_by(counts, "complaint_hour", "law_category")


def count_by_borough_and_severity(counts: DataFrame) -> DataFrame:
    """Count incidents by borough and law category."""
    return _sum_counts_by(counts, "borough", "law_category")


def rank_offenses_by_frequency(counts: DataFrame, top: int = 25) -> DataFrame:
    """Rank offense descriptions by frequency, treating null descriptions as one group."""
    order_by = [desc("crime_count"), "offense_description"]
    return rank_rows(_sum_counts_by(counts, "offense_description"), order_by, top)


def get_latest_window(counts: DataFrame, today: date, length: int) -> DataFrame:
    """Return one row with the bounds and incident count of the latest ``length``-day window.

    The window ends on the latest date with data or ``today``, whichever is earlier, and its start
    is clamped to the first date with data. The dates are null if the input is empty.
    """
    day = col("complaint_date")
    end = least(over_global_window(F.max(day)), lit(today))
    daily_totals = _sum_counts_by(counts, day).withColumns(
        {"start": date_sub(end, length - 1), "end": end}
    )
    return daily_totals.select(
        greatest(F.min(day), F.max("start")).alias("window_start"),
        F.max("end").alias("window_end"),
        F.max(day).alias("latest_day"),
        total("crime_count", day.between(col("start"), col("end"))).alias(
            "crime_count"
        ),
    )


def weekday_hour_heatmap(counts: DataFrame) -> DataFrame:
    """Return all 168 hours of the week with their counts and intensity relative to the peak."""
    zero_grid = counts.sparkSession.range(7 * 24, numPartitions=1).select(
        (floor(col("id") / 24) + 1).alias("day_of_week"),
        (col("id") % 24).alias("hour"),
        lit(0).alias("crime_count"),
    )
    grid = _sum_counts_by(
        _select_weekday_hour(counts).unionByName(zero_grid), "day_of_week", "hour"
    )
    peak_count = greatest(over_global_window(F.max("crime_count")), lit(1))
    return grid.withColumn("intensity", col("crime_count") / peak_count)


def compute_rate_per_100k(counts: DataFrame, demographics: DataFrame) -> DataFrame:
    """Compute incidents per 100,000 residents, joined with borough demographics.

    For the five official boroughs, crime and poverty rates are also indexed to their maximums.
    """
    is_known_borough = col("borough").isin(*city.BOROUGHS)

    def scale_to_max(name: str, min_divisor: float) -> Column:
        value = when(is_known_borough, zeroifnull(name))
        divisor = greatest(over_global_window(F.max(value)), lit(min_divisor))
        return when(is_known_borough, greatest(100 * value / divisor, lit(MIN_INDEX)))

    rate = try_divide("crime_count", "total_population") * 100_000
    return (
        _sum_counts_by(counts, "borough")
        .join(demographics, "borough")
        .select("borough", *schemas.BOROUGH_MEASURES.names, "crime_count")
        .withColumn("crime_rate_per_100k", rate)
        .withColumns(
            {
                "rate_index": scale_to_max("crime_rate_per_100k", 1.0),
                "poverty_index": scale_to_max("poverty_rate", 0.01),
            }
        )
    )


def compute_incident_shares(counts: DataFrame) -> DataFrame:
    """Compute incident shares by borough, falling back to law category, then to a single slice."""
    groupings = {
        "borough": when(col("borough").isin(*city.BOROUGHS), col("borough")),
        "law_category": col("law_category"),
        "window": lit(ALL_EVENTS),
    }
    candidates = posexplode(array(*groupings.values())).alias(
        "preference", "slice_name"
    )
    slices = _sum_counts_by(
        counts.select("crime_count", candidates).dropna(), "preference", "slice_name"
    )
    return (
        slices.withColumn("best", over_global_window(F.min("preference")))
        .filter(col("preference") == col("best"))
        .select(
            "slice_name",
            get(lit(list(groupings)), "preference").alias("basis"),
            "crime_count",
            (col("crime_count") / over_global_window(F.sum("crime_count"))).alias(
                "share"
            ),
        )
    )


def headline_metrics(
    counts: DataFrame, latest_day: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Return one row with the total, top borough, highest rate, peak hour and lead metric.

    The lead metric is the top specific offense of the latest day, or of the window if that day has
    no counts. It falls back to the top law category, then the top borough, then the total.
    """
    count_desc = desc("crime_count")
    boroughs = _sum_counts_by(
        counts.filter(col("borough").isin(*city.BOROUGHS)), "borough"
    )
    categories = _sum_counts_by(counts, "law_category").dropna()
    hourly_counts = _sum_counts_by(_select_weekday_hour(counts), "day_of_week", "hour")
    fallback = counts.filter(latest_day.select(count("*")).scalar() == 0)
    offenses = leading_offenses(latest_day.unionByName(fallback)).filter(
        _is_specific_offense()
    )
    rates = compute_rate_per_100k(counts, demographics).select(
        "borough", "crime_rate_per_100k"
    )
    metrics = counts.select(total("crime_count").alias("row_count")).withColumns(
        {
            "borough": _first_row_as_struct(boroughs, count_desc, "borough"),
            "category": _first_row_as_struct(categories, count_desc, "law_category"),
            "peak": _first_row_as_struct(
                hourly_counts, count_desc, "day_of_week", "hour"
            ),
            "offense": _first_row_as_struct(offenses, "rank"),
            "rate": _first_row_as_struct(
                rates, zeroifnull("crime_rate_per_100k").desc(), "borough"
            ),
        }
    )
    lead_metric = coalesce(
        _lead_metric_or_null(
            "offense", col("offense.offense_label"), "offense.crime_count"
        ),
        _lead_metric_or_null(
            "law_category", col("category.law_category"), "category.crime_count"
        ),
        _lead_metric_or_null("borough", col("borough.borough"), "borough.crime_count"),
        _lead_metric_or_null("window", lit(ALL_EVENTS), "row_count"),
    )
    return metrics.withColumn("lead", lead_metric).select(
        "row_count",
        col("borough.borough").alias("top_borough"),
        col("borough.crime_count").alias("top_borough_count"),
        col("rate.borough").alias("top_rate_borough"),
        col("rate.crime_rate_per_100k").alias("top_rate"),
        col("peak.day_of_week").alias("peak_day_of_week"),
        col("peak.hour").alias("peak_hour"),
        col("peak.crime_count").alias("peak_count"),
        "lead.*",
    )


def build_borough_summaries(
    boroughs: DataFrame,
    counts: DataFrame,
    latest_day: DataFrame,
    demographics: DataFrame,
) -> DataFrame:
    """Compute the rate, mix and headline panel metrics separately for each of ``boroughs``."""
    count_desc = desc("crime_count")
    borough = col("borough")
    offense_keys = ["offense_label", "law_category"]
    candidates = enumerate([latest_day, counts])
    periods = union_by_name(
        df.withColumn("choice", lit(priority)) for priority, df in candidates
    )
    offenses = rank_within_groups(
        _sum_counts_by(periods, "borough", "choice", *offense_keys),
        ["borough", "choice"],
        [count_desc, *offense_keys],
        10,
    )
    offenses = offenses.withColumn(
        "chosen", F.min("choice").over(Window.partitionBy("borough"))
    )
    specific_offenses = offenses.filter(
        (col("choice") == col("chosen")) & _is_specific_offense()
    )
    hourly_counts = _sum_counts_by(
        _select_weekday_hour(counts, "borough"), "borough", "day_of_week", "hour"
    )
    metric_specs = {
        "volume": (_sum_counts_by(counts, "borough"), count_desc),
        "rate": (
            compute_rate_per_100k(counts, demographics).drop(
                "rate_index", "poverty_index"
            ),
            count_desc,
        ),
        "category": (
            _sum_counts_by(counts, "borough", "law_category").dropna(),
            count_desc,
            "law_category",
        ),
        "peak": (hourly_counts, count_desc, "day_of_week", "hour"),
        "offense": (specific_offenses, "rank"),
    }
    top_rows = [
        rank_within_groups(df, ["borough"], order_by, 1).select(
            borough, struct("*").alias(name)
        )
        for name, (df, *order_by) in metric_specs.items()
    ]
    by_borough = union_by_name([boroughs, *top_rows]).groupBy(borough)
    metrics = by_borough.agg(*[F.max(name).alias(name) for name in metric_specs])

    known_borough = when(borough.isin(*city.BOROUGHS), col("volume.borough"))
    lead_metric = coalesce(
        _lead_metric_or_null(
            "offense", col("offense.offense_label"), "offense.crime_count"
        ),
        _lead_metric_or_null(
            "law_category", col("category.law_category"), "category.crime_count"
        ),
        _lead_metric_or_null("borough", known_borough, "crime_count"),
        _lead_metric_or_null("window", lit(ALL_EVENTS), "crime_count"),
    )
    groupings = {
        "borough": known_borough,
        "law_category": col("category"),
        "window": col("volume"),
    }
    summaries = metrics.withColumn("crime_count", zeroifnull("volume.crime_count"))
    return summaries.withColumn("lead", lead_metric).select(
        "borough",
        "crime_count",
        "rate.total_population",
        "rate.crime_rate_per_100k",
        first_match(
            (value.isNotNull(), name) for name, value in groupings.items()
        ).alias("mix_basis"),
        col("peak.day_of_week").alias("peak_day_of_week"),
        col("peak.hour").alias("peak_hour"),
        col("peak.crime_count").alias("peak_count"),
        "lead.*",
    )


def _is_specific_offense() -> Column:
    return ~col("offense_label").isin(*VAGUE_LABELS)


def _lead_metric_or_null(kind: str, label: Column, count_col: str) -> Column:
    fields = {"lead_kind": lit(kind), "lead_label": label, "lead_count": col(count_col)}
    return when(
        label.isNotNull(), struct(*[expr.alias(name) for name, expr in fields.items()])
    )


def _sum_counts_by(counts: DataFrame, *keys: Column | str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("crime_count").alias("crime_count"))


def _select_weekday_hour(counts: DataFrame, *extra_cols: str) -> DataFrame:
    return counts.select(
        *extra_cols,
        weekday("complaint_date").alias("day_of_week"),
        col("complaint_hour").alias("hour"),
        "crime_count",
    )


def _first_row_as_struct(df: DataFrame, *order_by: Column | str) -> Column:
    """Return the first row in the given order as a struct, or null if ``df`` is empty."""
    return df.orderBy(*order_by).limit(1).select(struct("*")).scalar()
