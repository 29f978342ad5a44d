"""Score scenarios (a location, time and travel mode) on a scale from 1 to 99.

Scenarios are never shuffled. Data-dependent values are computed once per *area* (a borough at
one of the four scenario hours), and the result, at most 20 rows, is broadcast. Materialize areas
that are expensive to compute to avoid a broadcast timeout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    desc,
    floor,
    format_number,
    lit,
    lower,
    sort_array,
    struct,
    translate,
    when,
)

from civicspark import city, schemas, scorecard
from civicspark.functions.choices import first_match, lookup
from civicspark.functions.numbers import clamp_upper, clamp, half_even
from civicspark.functions.text import strip
from civicspark.operators.relational import (
    count_by,
    deduplicate_by_key,
    rank_within_groups,
)
from civicspark.scorecard import STANDARD, Scorecard, WitnessRule

AREA_KEYS = ["borough", "hour"]

# Score factors, in the order they appear in the ``receipt`` column.
FACTORS = ("baseline", "area", "route", "comfort", "behavior")
SCORE_COLUMNS = (
    *[f"{name}_points" for name in FACTORS],
    "raw_points",
    "score",
    "category",
)

RECENT_OFFENSE_DAYS = 14
RECENT_OFFENSES = 3

# Each rule is (kind, field, options). The first match determines the scenario's headline.
HEADLINE_RULES = (
    ("alone", "group_context", scorecard.ALONE),
    ("low_awareness", "awareness", ("vibing-not-observing", "main-character-energy")),
    (
        "late_hours",
        "time_range",
        ("late-night-decisions", "you-should-probably-be-home"),
    ),
)
HEADLINES = {
    "alone": "Going alone adds to this score in ",
    "low_awareness": "Paying little attention adds to this score in ",
    "late_hours": "The late hour adds to this score in ",
    "default": "This score follows the usual pattern in ",
}

# Maps each score category to (short label, advice).
VERDICTS = {
    "LOW": ("Easy outing", "The usual care is enough."),
    "MEDIUM": ("Ordinary outing", "Keep an eye on your surroundings."),
    "HIGH": ("Watchful outing", "Prefer busy, well-lit streets and plan the way home."),
    "VERY HIGH": (
        "Demanding outing",
        "Consider company, another route or another time.",
    ),
}

# Descriptions of the factors that don't depend on the scenario's area.
FACTOR_DETAILS = {
    "route": "How exposed the chosen way of getting there is.",
    "comfort": "The time of day, and how many people are likely to be around.",
    "behavior": "The activity, attention, appearance, setting and company that were chosen.",
}


def resolve(scenarios: DataFrame) -> DataFrame:
    """Fill null fields with their defaults, and add each scenario's ``borough`` and ``hour``."""
    borough_by_place = {
        place: name for name, places in scorecard.PLACES.items() for place in places
    }
    place_slug = translate(strip(lower("location")), " _", "--")
    return scenarios.fillna(scorecard.DEFAULT_OPTIONS).withColumns(
        {
            "borough": lookup(place_slug, borough_by_place, scorecard.DEFAULT_BOROUGH),
            "hour": lookup("time_range", scorecard.HOURS, scorecard.DEFAULT_HOUR).cast(
                "long"
            ),
        }
    )


def with_option_points(resolved: DataFrame, card: Scorecard = STANDARD) -> DataFrame:
    """Add the point columns that depend only on the selected options."""

    def lookup_points(field: str) -> Column:
        return lookup(field, card.points[field], default=0)

    points = {
        "route_points": lookup_points("movement"),
        "behavior_points": sum(map(lookup_points, scorecard.BEHAVIOR_FIELDS)),
        "time_points": lookup_points("time_range"),
        "witness_points": sum(map(_rule_points, card.witness_rules), lit(0)),
    }
    points_df = resolved.withColumns(
        {name: value.cast("long") for name, value in points.items()}
    )
    return points_df.withColumn(
        "comfort_points", col("time_points") + col("witness_points")
    )


def compute_calibration(scenarios: DataFrame, card: Scorecard = STANDARD) -> DataFrame:
    """Return one row comparing the scorecard's theoretical point ranges with the observed range."""
    (swing_min, swing_max), (raw_min, raw_max) = card.swing_range(), card.raw_range()
    scorecard_stats = {
        "combinations": card.combinations(),
        "swing_min": swing_min,
        "swing_max": swing_max,
        "raw_min": raw_min,
        "raw_max": raw_max,
    }
    swing = col("behavior_points") + col("comfort_points")
    return with_option_points(resolve(scenarios), card).select(
        *[
            lit(value).cast("long").alias(name)
            for name, value in scorecard_stats.items()
        ],
        count("*").alias("scenario_count"),
        F.min(swing).alias("observed_swing_min"),
        F.max(swing).alias("observed_swing_max"),
    )


def build_area_context(
    features: DataFrame, pressure_col: str = "crime_pressure_score"
) -> DataFrame:
    """Compute each area's ``latest_day``, trailing history as of that day, and mean ``pressure``.

    Pass the risk features to use observed pressure without a model, or pass the latest
    predictions and the name of their prediction column.
    """
    history_columns = schemas.RECENT_HISTORY.names
    latest = F.max(struct("feature_date", *history_columns))
    return (
        features.filter(_is_scenario_area())
        .groupBy(*AREA_KEYS)
        .agg(
            latest.feature_date.alias("latest_day"),
            *[latest[name].alias(name) for name in history_columns],
            avg(pressure_col).alias("pressure"),
        )
    )


def with_recent_offenses(areas: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add the borough's three most frequent offenses in the 14 days ending on ``latest_day``."""
    keys = [col("borough").alias("place"), "complaint_date", "offense_description"]
    daily_counts = count_by(
        incidents.filter(col("offense_description").isNotNull()), keys, "incidents"
    )
    is_recent = datediff("latest_day", "complaint_date").between(
        0, RECENT_OFFENSE_DAYS - 1
    )
    totals = (
        areas.join(daily_counts, (col("borough") == col("place")) & is_recent, "left")
        .groupBy(*areas.columns, "offense_description")
        .agg(F.sum("incidents").alias("incidents"))
    )
    order_by = [desc("incidents"), "offense_description"]
    pivot_columns = [
        F.max(when(col("rank") == rank, col(source))).alias(f"offense_{rank}{suffix}")
        for rank in range(1, RECENT_OFFENSES + 1)
        for source, suffix in (("offense_description", ""), ("incidents", "_count"))
    ]
    return (
        rank_within_groups(totals, AREA_KEYS, order_by, RECENT_OFFENSES)
        .groupBy(*areas.columns)
        .agg(*pivot_columns)
    )


def join_areas(resolved: DataFrame, areas: DataFrame) -> DataFrame:
    """Broadcast join the area columns onto each scenario, leaving nulls where no area matches."""
    # Filtering and deduplicating caps the broadcast at 20 rows (five boroughs at four hours).
    unique_areas = deduplicate_by_key(
        areas.filter(_is_scenario_area()), AREA_KEYS, areas.columns
    )
    return resolved.join(broadcast(unique_areas), AREA_KEYS, "left")


def compute_scores(
    scenarios: DataFrame, areas: DataFrame, card: Scorecard = STANDARD
) -> DataFrame:
    """Score each scenario, adding its area columns and the ``SCORE_COLUMNS``.

    ``areas`` is any table of ``pressure`` and ``recent_14d_incidents`` by borough and hour.
    Scenarios whose area has no pressure value are kept with a null score.
    """
    pressure = col("pressure")
    baseline = half_even(scorecard.BASELINE_PER_PRESSURE * pressure)
    pressure_points = half_even(scorecard.AREA_PER_PRESSURE * pressure)
    history_points = floor(col("recent_14d_incidents") / scorecard.INCIDENTS_PER_POINT)
    scored_areas = areas.withColumns(
        {
            "baseline_points": clamp(baseline, *scorecard.BASELINE_RANGE),
            "area_points": clamp_upper(pressure_points, scorecard.MAX_PRESSURE_POINTS)
            + clamp_upper(history_points, scorecard.MAX_HISTORY_POINTS),
        }
    )
    (raw_min, raw_max), (score_min, score_max) = card.raw_range(), scorecard.SCORE_RANGE
    scaled_score = score_min + (score_max - score_min) * (
        (col("raw_points") - raw_min) / max(raw_max - raw_min, 1)
    )
    category_cases = (
        (col("score") < upper_bound, name)
        for name, upper_bound in scorecard.CATEGORIES.items()
    )
    return (
        with_option_points(join_areas(resolve(scenarios), scored_areas), card)
        .withColumn("raw_points", sum(col(f"{name}_points") for name in FACTORS))
        .withColumn("score", clamp(half_even(scaled_score), score_min, score_max))
        .withColumn("category", first_match(category_cases))
    )


def explain_scores(scored: DataFrame) -> DataFrame:
    """Add a points breakdown, the factors sorted by descending magnitude, and a headline."""
    points = {name: col(f"{name}_points") for name in FACTORS}
    sort_keys = [
        struct(-F.abs(value), lit(position), lit(name).alias("factor"))
        for position, (name, value) in enumerate(points.items())
    ]
    sorted_factors = sort_array(array(*sort_keys)).factor
    has_score = col("score").isNotNull()
    headline_cases = (
        (col(field).isin(*options), kind) for kind, field, options in HEADLINE_RULES
    )
    explained = scored.withColumns(
        {
            "receipt": when(has_score, concat_ws(",", *points.values())),
            "top_factors": when(has_score, array_join(sorted_factors, ",")),
            "headline_kind": first_match(headline_cases, "default"),
        }
    )
    headline = concat(lookup("headline_kind", HEADLINES), "borough", lit("."))
    return explained.withColumn("headline", headline)


def with_verdicts(scored: DataFrame) -> DataFrame:
    """Add the category's verdict and persona, plus factor descriptions; null for unscored rows."""
    personas, verdicts = (
        dict(zip(VERDICTS, texts)) for texts in zip(*VERDICTS.values())
    )
    text_columns = {
        "verdict": lookup("category", verdicts),
        "persona": lookup("category", personas),
        "baseline_detail": concat(
            lit("An expected incident pressure of "),
            col("pressure").try_cast("decimal(38, 1)"),
            lit(" in "),
            "borough",
            lit(" at "),
            "hour",
            lit(":00."),
        ),
        "area_detail": concat(
            lit("Incidents reported in the borough in the previous two weeks: "),
            format_number("recent_14d_incidents", 0),
            lit("."),
        ),
        **{f"{factor}_detail": lit(text) for factor, text in FACTOR_DETAILS.items()},
    }
    has_score = col("score").isNotNull()
    return scored.withColumns(
        {name: when(has_score, text) for name, text in text_columns.items()}
    )


def _is_scenario_area() -> Column:
    hours = sorted({scorecard.DEFAULT_HOUR, *scorecard.HOURS.values()})
    return col("borough").isin(*city.BOROUGHS) & col("hour").isin(hours)


def _rule_points(rule: WitnessRule) -> Column:
    matches_rule = lit(True)
    for field, options in rule.options.items():
        matches_rule &= col(field).isin(*options)
    return when(matches_rule, rule.points).otherwise(0)
