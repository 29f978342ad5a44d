"""Queries for scenario scores and their intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators import scenarios
from civicspark.operators.scenarios import AREA_KEYS, SCORE_COLUMNS
from civicspark.plans import risk
from civicspark.queries.dataset import Dataset
from civicspark.queries.risk import create_trained_warehouse
from civicspark.session import materialize
from civicspark.sources.inputs import read_table


def resolve_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each scenario to a borough and hour."""
    return _resolve_scenarios(spark, folder).select("scenario_id", *AREA_KEYS)


def scenario_option_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the route and behavior points for each scenario."""
    points_df = scenarios.with_option_points(_resolve_scenarios(spark, folder))
    return points_df.select("scenario_id", "route_points", "behavior_points")


def scenario_comfort_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time-of-day, witness and comfort points for each scenario."""
    points_df = scenarios.with_option_points(_resolve_scenarios(spark, folder))
    return points_df.select(
        "scenario_id", "time_points", "witness_points", "comfort_points"
    )


def scenario_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the scorecard's possible point range with the range observed in the input."""
    return scenarios.compute_calibration(read_table(spark, folder, "risk_scenarios"))


def scenario_area_context(spark: SparkSession, folder: str) -> DataFrame:
    """Join each scenario to its borough's latest history and most frequent recent offenses."""
    data = Dataset(spark, folder)
    areas_df = scenarios.build_area_context(data.hourly_panel()).drop("pressure")
    areas_df = materialize(
        scenarios.with_recent_offenses(areas_df, _recent_offenses(data))
    )
    context_df = scenarios.join_areas(resolve_scenarios(spark, folder), areas_df)
    return context_df.select("scenario_id", *areas_df.columns)


def scenario_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Score scenarios using each area's historical mean pressure instead of a model prediction."""
    return _score_scenarios(spark, folder).select(
        "scenario_id", *AREA_KEYS, "pressure", *SCORE_COLUMNS
    )


def explain_scenario_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the breakdown, top factors and headline for each ``scenario_scorecard`` score."""
    return scenarios.explain_scores(_score_scenarios(spark, folder)).select(
        "scenario_id", "score", "receipt", "top_factors", "headline_kind", "headline"
    )


def score_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Score scenarios with the trained risk model and return the published scores."""
    return _published_scores(spark, folder).select(
        "scenario_id",
        *AREA_KEYS,
        "latest_day",
        "recent_14d_incidents",
        "pressure",
        *SCORE_COLUMNS,
    )


def scenario_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published scores with their verdict, persona and per-factor descriptions."""
    metric_columns = "recent_14d_incidents", "pressure", "score", "category"
    text_columns = (
        "verdict",
        "persona",
        *[f"{factor}_detail" for factor in scenarios.FACTORS],
    )
    return _published_scores(spark, folder).select(
        "scenario_id", *AREA_KEYS, *metric_columns, *text_columns
    )


def _published_scores(spark: SparkSession, folder: str) -> DataFrame:
    data = Dataset(spark, folder)
    warehouse, features_df = create_trained_warehouse(data)
    scenarios_df = read_table(spark, folder, "risk_scenarios")
    return risk.score_scenarios(
        warehouse, scenarios_df, features_df, _recent_offenses(data)
    )


def _resolve_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.resolve(read_table(spark, folder, "risk_scenarios"))


def _score_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    areas_df = materialize(
        scenarios.build_area_context(Dataset(spark, folder).hourly_panel())
    )
    return scenarios.compute_scores(
        read_table(spark, folder, "risk_scenarios"), areas_df
    )


def _recent_offenses(data: Dataset) -> DataFrame:
    columns = ("complaint_date", "borough", "offense_description")
    return data.incidents(*columns, latest_days=scenarios.RECENT_OFFENSE_DAYS)
