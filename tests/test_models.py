"""Tests for the feature tables and the holdout accuracy of the risk and resolution models."""

import math
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from datetime import date, timedelta
from multiprocessing import get_context
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import col, lit

from civicspark import schemas
from civicspark.models import resolution, risk
from civicspark.operators import resolution_times, risk_features
from civicspark.plans import resolution as resolution_jobs
from civicspark.plans import risk as risk_jobs
from civicspark.queries.catalog import all_queries
from civicspark.session import build_session, run_concurrently
from tests.helpers import (
    ML_QUERIES,
    assert_same_rows,
    by_sql,
    make_df,
    get_single_row,
    records,
    values,
)

FIRST_DAY = date(2025, 1, 1)
SMALL_FOREST = risk.ForestConfig(trees=5, min_leaf_rows=3)


def day(offset):
    return FIRST_DAY + timedelta(days=offset)


def make_incidents_df(spark, *day_offsets, borough="BRONX"):
    rows = [
        {"complaint_date": day(n), "complaint_hour": 22, "borough": borough}
        for n in day_offsets
    ]
    return make_df(spark, schemas.INCIDENT_FACT, rows)


def make_risk_features_df(incidents):
    census_schema = schemas.columns(schemas.BOROUGH_MEASURES, borough=schemas.TEXT)
    features = risk_features.risk_features(
        incidents, make_df(incidents.sparkSession, census_schema, [])
    )
    return make_df(incidents.sparkSession, schemas.RISK_FEATURES, records(features))


def root_mean_square(errors):
    return math.sqrt(fmean(error**2 for error in errors))


@pytest.fixture(scope="module")
def learned(spark, rough_folder):
    """Return the results of the queries that fit a model, keyed by query name."""
    queries = [all_queries()[name] for name in ML_QUERIES]
    jobs = [
        lambda query=query: query(spark, rough_folder).toArrow() for query in queries
    ]
    return dict(zip(ML_QUERIES, run_concurrently(spark, *jobs)))


def test_trailing_history_excludes_current_day_and_fills_date_gaps(spark):
    incidents = make_incidents_df(spark, 0, 1, 8).union(
        make_incidents_df(spark, 4, borough="QUEENS")
    )
    history = risk_features.compute_trailing_history(incidents)
    assert history.count() == 2 * 9
    latest_history = history.filter(col("feature_date") == day(8))
    assert values(
        latest_history, "borough", "recent_7d_incidents", "recent_14d_incidents"
    ) == [
        ("BRONX", 1, 2),
        ("QUEENS", 1, 1),
    ]


@pytest.mark.parametrize(("last", "hours"), [(29, 0), (30, 24)])
def test_features_require_thirty_days_of_history(spark, last, hours):
    assert make_risk_features_df(make_incidents_df(spark, 0, last)).count() == hours


def test_holdout_splits_long_history_by_time_and_short_history_by_hash(spark):
    long_history = risk_features.with_holdout(
        make_risk_features_df(make_incidents_df(spark, 0, 90))
    )
    holdout = set(values(long_history.filter("is_eval"), "split_rule", "feature_date"))
    assert holdout == {("time", day(offset)) for offset in range(60, 91)}

    short_history = risk_features.with_holdout(
        make_risk_features_df(make_incidents_df(spark, 0, 89))
    )
    assert set(values(short_history, "split_rule")) == {"hash"}
    assert fmean(values(short_history, "is_eval")) == pytest.approx(0.2, abs=0.03)


def test_risk_model_rmse_is_within_tolerance_of_hourly_mean_baseline(
    learned, rough_folder
):
    split = records(by_sql(rough_folder, "risk_split"))
    train_labels = {}
    for row in split:
        if not row["is_eval"]:
            train_labels.setdefault((row["borough"], row["hour"]), []).append(
                row[risk.LABEL]
            )
    rows = records(learned["risk_holdout_metrics"])
    assert len(rows) == sum(row["is_eval"] for row in split)
    for row in rows:
        assert row["baseline_score"] == pytest.approx(
            fmean(train_labels[row["borough"], row["hour"]])
        )
    assert 0 <= min(values(rows, risk.PREDICTION))
    assert max(values(rows, risk.PREDICTION)) <= max(map(max, train_labels.values()))

    errors = [row[risk.LABEL] - row[risk.PREDICTION] for row in rows]
    rmse = root_mean_square(errors)
    r2 = 1 - rmse**2 / pvariance(values(rows, risk.LABEL))
    (reported_metrics,) = set(values(rows, "mae", "rmse", "r2"))
    assert reported_metrics == pytest.approx((fmean(map(abs, errors)), rmse, r2))
    assert rmse <= 1.05 * root_mean_square(
        r[risk.LABEL] - r["baseline_score"] for r in rows
    )

    summary = get_single_row(learned["train_risk_model"])
    assert (summary["fitted_rows"], summary["eval_rows"]) == (
        len(split) - len(rows),
        len(rows),
    )
    assert summary["tree_count"] == 80 and 1 <= summary["deepest_tree"] <= 12


def test_feature_importance_ranks_all_features_by_gain(learned):
    ranking = sorted(
        records(learned["risk_feature_importance"]), key=lambda row: row["rank"]
    )
    assert sorted(row["feature"] for row in ranking) == sorted(risk.FEATURE_COLUMNS)
    gains = [row["importance_gain"] for row in ranking]
    assert gains == sorted(gains, reverse=True) and gains[4] > 0
    assert max(ranking, key=lambda row: row["importance_weight"])["feature"] == "hour"
    for row in ranking:
        meets_min_split_size = (
            row["importance_cover"] >= 2 * risk.ForestConfig.min_leaf_rows
        )
        assert meets_min_split_size == (row["importance_weight"] > 0)
    assert [row["is_top"] for row in ranking] == [True] * 5 + [False] * 10


def test_scenarios_use_latest_day_predictions(learned, rough_folder):
    features = by_sql(rough_folder, "risk_features").select(
        ["feature_date", *risk.FEATURE_COLUMNS]
    )
    last_day = max(values(features, "feature_date"))
    latest_features = [
        row for row in records(features) if row["feature_date"] == last_day
    ]
    assert_same_rows(
        learned["predict_latest_risk"].drop_columns(risk.PREDICTION), latest_features
    )

    # Each query fits its own forest, so this also checks that training is deterministic.
    predictions = values(
        learned["predict_latest_risk"], "borough", "hour", risk.PREDICTION
    )
    scores = learned["score_scenarios"]
    assert set(values(scores, "borough", "hour", "pressure")) <= set(predictions)
    context_columns = [
        "scenario_id",
        "borough",
        "hour",
        "latest_day",
        "recent_14d_incidents",
    ]
    expected = by_sql(rough_folder, "scenario_area_context")
    assert_same_rows(scores.select(context_columns), expected.select(context_columns))
    for raw_points, score in set(values(scores, "raw_points", "score")):
        assert score == round(1 + 98 * ((raw_points + 64) / 223))


def test_saved_risk_model_has_no_holdout_leakage(spark, warehouse):
    features = make_risk_features_df(
        make_incidents_df(spark, *range(91), *list(range(60, 91)) * 9)
    )
    train_df = risk_features.with_holdout(features).filter("NOT is_eval")
    risk_jobs.train(warehouse, features, SMALL_FOREST)
    saved_model = risk_jobs.load_model(warehouse)
    predictions = risk.predict(saved_model, features)
    assert_same_rows(
        predictions, risk.predict(risk.fit(train_df, SMALL_FOREST), features)
    )
    assert 0.5 < max(values(predictions, risk.PREDICTION)) <= 1

    unseen_borough_df = features.withColumn("borough", lit("UNSEEN"))
    assert None not in values(
        risk.predict(saved_model, unseen_borough_df), risk.PREDICTION
    )


def forest_predictions(cores):
    spark = build_session(f"local[{cores}]")
    features = make_risk_features_df(
        make_incidents_df(spark, *[n * n % 70 for n in range(200)])
    )
    predictions = risk.predict(risk.fit(features, SMALL_FOREST), features)
    return values(predictions, "feature_date", "hour", risk.PREDICTION)


def test_risk_model_is_deterministic_across_core_counts():
    with ProcessPoolExecutor(2, get_context("spawn"), max_tasks_per_child=1) as pool:
        one_core_rows, three_core_rows = pool.map(forest_predictions, [1, 3])
    assert (
        one_core_rows == three_core_rows and len({row[-1] for row in one_core_rows}) > 2
    )


def test_verdicts_preserve_scores_and_have_distinct_text_per_category(learned):
    rows = records(learned["scenario_verdicts"])
    shared_columns = learned["scenario_verdicts"].column_names[:7]
    assert values(rows, *shared_columns) == values(
        learned["score_scenarios"], *shared_columns
    )
    for text_column in ("verdict", "persona"):
        pairs = set(values(rows, "category", text_column))
        assert (
            len(pairs) == len(dict(pairs)) == len({text for _, text in pairs if text})
        )


def test_scenario_scores_are_null_without_training_data(spark, warehouse):
    incidents = make_incidents_df(spark, 0)
    features = make_risk_features_df(incidents)
    assert risk_jobs.train(warehouse, features).isEmpty()
    assert risk_jobs.load_model(warehouse) is None
    scenarios_df = make_df(spark, "risk_scenarios", [{"scenario_id": 1}])
    scores = risk_jobs.score_scenarios(warehouse, scenarios_df, features, incidents)
    assert values(scores, "scenario_id", "route_points", "score") == [(1, 2, None)]


def make_resolution_features_df(spark, *rows):
    columns = ("complaint_created_date", "complaint_type", "resolution_hours")
    fact = make_df(
        spark, schemas.REQUEST_FACT, [dict(zip(columns, row)) for row in rows]
    )
    return resolution_times.resolution_features(fact, run_date=day(61))


def test_resolution_features_exclude_null_and_out_of_range_hours(spark):
    hours = [None, -1, 0, 2159, 2160]
    features = make_resolution_features_df(
        spark, *[(day(n % 2), "A", value) for n, value in enumerate(hours)]
    )
    assert values(features, "resolution_hours", "is_eval") == [(0, False), (2159, True)]


def test_resolution_model_outperforms_mean_baseline(learned, rough_folder):
    scored = records(learned["score_resolution"])
    features = by_sql(rough_folder, "resolution_features")
    assert values(scored, "unique_key", "is_eval") == values(
        features, "unique_key", "is_eval"
    )
    train_mean = fmean(
        row["actual_resolution_hours"] for row in scored if not row["is_eval"]
    )
    holdout = [row for row in scored if row["is_eval"]]
    pairs = values(holdout, "actual_resolution_hours", resolution.PREDICTION)

    summary = get_single_row(learned["train_resolution_model"])
    assert summary["eval_rows"] == len(pairs)
    assert summary["baseline_mae"] == pytest.approx(
        fmean(abs(actual - train_mean) for actual, _ in pairs)
    )
    assert summary["mae"] == pytest.approx(
        fmean(abs(actual - predicted) for actual, predicted in pairs)
    )

    backtests = records(learned["resolution_rolling_holdout"])
    assert len(backtests) == 3
    for metrics in [summary, *backtests]:
        assert metrics["mae"] <= min(metrics["rmse"], 0.7 * metrics["baseline_mae"])
    for run in backtests:
        ages = [
            (run["run_date"] - row["complaint_created_date"]).days for row in scored
        ]
        assert run["fitted_rows"] == sum(age > 60 for age in ages)
        assert run["eval_rows"] == sum(0 < age <= 60 for age in ages)


def test_all_groups_are_ranked_by_predicted_resolution_time(learned):
    ranking = learned["fastest_predicted_resolutions"]
    groups = values(ranking, "rank", "avg_predicted_hours", "is_top")
    ranks, predictions, top_flags = map(list, zip(*groups))
    assert ranks == list(range(1, len(groups) + 1))
    assert predictions == sorted(predictions)
    assert top_flags == [rank <= 25 for rank in ranks]

    rows_by_group = defaultdict(list)
    for row in records(learned["score_resolution"]):
        if row["unique_key"] is not None:
            rows_by_group[row["borough"], row["complaint_type"]].append(row)
    assert len(rows_by_group) == len(groups)
    for group in records(ranking):
        group_rows = rows_by_group[group["borough"], group["complaint_type"]]
        means = [
            fmean(values(group_rows, f"{prefix}_resolution_hours"))
            for prefix in ("actual", "predicted")
        ]
        assert group["request_count"] == len(group_rows)
        assert [
            group["avg_actual_hours"],
            group["avg_predicted_hours"],
        ] == pytest.approx(means)


def test_holdout_metrics_are_computed_per_complaint_type(learned):
    scored = records(learned["score_resolution"])
    train_mean = fmean(
        row["actual_resolution_hours"] for row in scored if not row["is_eval"]
    )

    def compute_expected_metrics(complaint_type):
        type_rows = [row for row in scored if row["complaint_type"] == complaint_type]
        holdout = [row for row in type_rows if row["is_eval"]]
        pairs = values(holdout, "actual_resolution_hours", resolution.PREDICTION)
        errors = [predicted - actual for actual, predicted in pairs]
        mean_actual = fmean(h for h, _ in pairs)
        return {
            "complaint_type": complaint_type,
            "fitted_rows": len(type_rows) - len(pairs),
            "eval_rows": len(pairs),
            "avg_actual_hours": mean_actual,
            "baseline_mae": fmean(abs(actual - train_mean) for actual, _ in pairs),
            "mae": fmean(map(abs, errors)),
            "rmse": root_mean_square(errors),
            "bias": fmean(errors),
            "relative_mae": (
                fmean(map(abs, errors)) / mean_actual if mean_actual else None
            ),
        }

    complaint_types = {row["complaint_type"] for row in scored if row["is_eval"]}
    assert_same_rows(
        learned["resolution_errors_by_type"],
        list(map(compute_expected_metrics, complaint_types)),
    )


def test_saved_resolution_model_scores_null_and_unseen_types(spark, warehouse):
    train_rows = [(day(0), "FAST", 2), (day(0), "SLOW", 200), (day(0), None, 50)] * 10
    features = make_resolution_features_df(
        spark, *train_rows, (day(7), "FAST", 2000), (day(7), "UNSEEN", 2000)
    )
    resolution_jobs.train(warehouse, features)
    scores = resolution_jobs.score(warehouse, features)
    predictions = dict(values(scores, "complaint_type", resolution.PREDICTION))
    assert 2 <= predictions.pop("UNSEEN") <= 200
    assert predictions == pytest.approx({"FAST": 2, "SLOW": 200, None: 50})
    assert scores.count() == features.count()


def test_resolution_model_is_skipped_without_training_data(spark, warehouse):
    features = make_resolution_features_df(spark, (day(30), "A", 5))
    assert resolution_jobs.train(warehouse, features).isEmpty()
    assert resolution_jobs.score(warehouse, features).isEmpty()
    backtests = resolution_jobs.evaluate_rolling_holdout(features, [day(31), day(200)])
    assert values(backtests, "fitted_rows", "eval_rows", "baseline_mae", "mae") == [
        (0, 1, None, None),
        (1, 0, None, None),
    ]
