"""Tests for the scenario scorecard, using synthetic scenarios."""

import itertools
from datetime import date

from civicspark import schemas, scorecard
from civicspark.operators import scenarios
from civicspark.schemas import DATE, DOUBLE, LONG, TEXT, columns
from tests.helpers import make_df, get_single_row, values

AREA_SCHEMA = columns(
    borough=TEXT, hour=LONG, pressure=DOUBLE, recent_14d_incidents=LONG
)


def make_scenarios_df(spark, *rows):
    return make_df(
        spark,
        "risk_scenarios",
        [{"scenario_id": n} | row for n, row in enumerate(rows)],
    )


def make_area(pressure, recent_incidents, borough="MANHATTAN", hour=23):
    return dict(zip(AREA_SCHEMA.names, (borough, hour, pressure, recent_incidents)))


def test_resolves_location_and_time_range_to_borough_and_hour(spark):
    rows = [
        {"location": "\tLong_Island City ", "time_range": "after-work-wander"},
        {"location": "park  slope", "time_range": " after-work-wander"},
        {},
    ]
    assert values(
        scenarios.resolve(make_scenarios_df(spark, *rows)),
        "scenario_id",
        "borough",
        "hour",
    ) == [
        (0, "QUEENS", 18),
        (1, "MANHATTAN", 23),
        (2, "MANHATTAN", 23),
    ]


def test_scores_default_scenario(spark):
    scored_df = scenarios.compute_scores(
        make_scenarios_df(spark, {}),
        make_df(spark, AREA_SCHEMA, [make_area(6.0, 1500)]),
    )
    row = get_single_row(scenarios.explain_scores(scored_df))
    assert (row["receipt"], row["raw_points"]) == ("20,8,2,-9,-12", 9)
    assert (row["score"], row["category"], row["headline_kind"]) == (
        33,
        "LOW",
        "late_hours",
    )
    assert row["top_factors"] == "baseline,behavior,comfort,area,route"


def test_unknown_options_score_zero_points(spark):
    unknown_df = make_scenarios_df(spark, dict.fromkeys(scorecard.DEFAULT_OPTIONS, ""))
    scored_df = scenarios.compute_scores(
        unknown_df, make_df(spark, AREA_SCHEMA, [make_area(0.0, 0)])
    )
    assert values(
        scenarios.explain_scores(scored_df), "receipt", "top_factors", "headline_kind"
    ) == [("1,0,0,0,0", "baseline,area,route,comfort,behavior", "default")]


def test_returns_one_row_per_scenario_when_area_is_missing_or_duplicated(spark):
    areas_df = make_df(spark, AREA_SCHEMA, [make_area(500.0, 10**6)] * 2)
    scored_df = scenarios.explain_scores(
        scenarios.compute_scores(
            make_scenarios_df(spark, {}, {"location": "dumbo"}), areas_df
        )
    )
    assert values(scored_df, "scenario_id", "route_points", "receipt", "category") == [
        (0, 2, "34,12,2,-9,-12", "MEDIUM"),
        (1, 2, None, None),
    ]


def test_verdict_text_is_populated_only_for_non_null_scores(spark):
    areas_df = make_df(spark, AREA_SCHEMA, [make_area(2.96, 12_480)])
    scored_df = scenarios.compute_scores(
        make_scenarios_df(spark, {}, {"location": "dumbo"}), areas_df
    )
    verdicts_df = scenarios.with_verdicts(scored_df)
    text_cols = [name for name in verdicts_df.columns if name not in scored_df.columns]
    unscored_row, scored_row = values(verdicts_df, *text_cols)
    assert unscored_row == (None,) * 7 and len(set(filter(None, scored_row))) == 7
    assert "3.0 in MANHATTAN at 23:00" in scored_row[text_cols.index("baseline_detail")]
    assert "12,480" in scored_row[text_cols.index("area_detail")]


def test_standard_scorecard_combinations_and_ranges():
    card = scorecard.STANDARD
    assert card.combinations() == 1_092_000
    assert (card.swing_range(), card.raw_range()) == ((-67, 103), (-64, 159))


def test_custom_scorecard_range_matches_exhaustive_enumeration(spark):
    standard_points = scorecard.OPTION_POINTS
    points = {
        field: dict(list(standard_points[field].items())[2:4])
        for field in standard_points
    }
    conditions = {"chaos": ("bad-decisions-pending",), "movement": ("side-street",)}
    card = scorecard.Scorecard(
        points, (*scorecard.WITNESS_RULES, scorecard.WitnessRule(40, conditions))
    )
    combinations = [
        dict(zip(points, options)) for options in itertools.product(*points.values())
    ]
    row = get_single_row(
        scenarios.compute_calibration(make_scenarios_df(spark, *combinations), card)
    )
    assert row["combinations"] == row["scenario_count"] == 256
    assert row["swing_min"] == row["observed_swing_min"]
    assert row["swing_max"] == row["observed_swing_max"]


def test_recent_offenses_cover_14_days_and_leave_unused_ranks_null(spark):
    offenses = [(14, "B"), (1, "A"), (15, "later"), (7, None), (7, None)]
    incidents = [
        {
            "borough": "BRONX",
            "complaint_date": date(2025, 3, day),
            "offense_description": name,
        }
        for day, name in offenses
    ]
    incidents.append(incidents[0] | {"complaint_date": date(2025, 2, 28)})
    defaults = {"hour": 2, "latest_day": date(2025, 3, 14)}
    areas = [defaults | {"borough": name} for name in ("BRONX", "X")]
    context_df = scenarios.with_recent_offenses(
        make_df(spark, columns(borough=TEXT, hour=LONG, latest_day=DATE), areas),
        make_df(spark, schemas.INCIDENT_FACT, incidents),
    )
    assert values(
        context_df, "borough", "offense_1", "offense_2", "offense_2_count", "offense_3"
    ) == [
        ("BRONX", "A", "B", 1, None),
        ("X", None, None, None, None),
    ]
