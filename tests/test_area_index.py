"""Tests for the area index and its components against hand-computed expected values."""

import hashlib
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from civicspark import schemas
from civicspark.operators import area_components, area_index
from tests.helpers import (
    assert_same_rows,
    parse_ts,
    make_df,
    get_single_row,
    records,
    values,
)

LATEST_DATE = date(2025, 3, 31)


def ago(days):
    return LATEST_DATE - timedelta(days=days)


def make_signal(days_ago, borough="BRONX", **overrides):
    defaults = {"signal_category": "noise", "signal_weight": 1.35, "is_open": False}
    return {"signal_date": ago(days_ago), "borough": borough} | defaults | overrides


def make_incident(days_ago, borough="BRONX", hour=12):
    return {"complaint_date": ago(days_ago), "borough": borough, "complaint_hour": hour}


def make_clean_alert(days_ago, borough="BRONX", **overrides):
    defaults = {"mode": "subway", "alert_id": "1", "route_id": "6", "alert_weight": 5}
    return (
        {"snapshot_date": ago(days_ago), "borough_hint": borough} | defaults | overrides
    )


def make_source_dfs(spark, signals=(), incidents=(), alerts=()):
    return (
        make_df(spark, schemas.STREET_SIGNALS, signals),
        make_df(spark, schemas.INCIDENT_FACT, incidents),
        make_df(spark, schemas.CLEAN_ALERTS, alerts),
    )


def stable_hash(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16)


def test_category_score_combines_volume_spike_and_open_ratio(spark):
    latest = [
        make_signal(0, unique_key=key, descriptor=f"of {key}") for key in ("9", "10")
    ]
    earlier = (
        [make_signal(6, is_open=True)] * 7
        + [make_signal(7)] * 18
        + [make_signal(27), make_signal(28)]
    )
    signals_df, _, _ = make_source_dfs(spark, latest + earlier)
    row = get_single_row(area_components.signal_category_stats(signals_df))
    assert (row["latest_count"], row["count_7d"], row["count_28d"]) == (2, 9, 28)
    assert (row["spike_ratio"], row["open_ratio"], row["category_score"]) == (
        2.0,
        0.25,
        17,
    )
    assert row["example_descriptor"] == "of 9"


def test_ratios_round_half_up(spark):
    # Open ratio: 23 / 40 = 0.575. Spike ratio (latest day / 28-day mean): 7 / (160 / 28) = 1.225.
    bronx = [make_signal(0, is_open=i < 23) for i in range(40)]
    queens = [make_signal(int(i >= 7), "QUEENS") for i in range(160)]
    labeled_df = area_index.area_labels(
        area_index.area_index(*make_source_dfs(spark, bronx + queens))
    )
    ratios = values(
        labeled_df, "borough", "open_ratio", "avg_spike_ratio", "top_signal_spike_ratio"
    )
    assert ratios == [("BRONX", 0.58, 28, 28), ("QUEENS", 0, 1.23, 1.23)]


def test_incident_pressure_uses_90_day_window(spark):
    bronx = [make_incident(0, hour=hour) for hour in (3, 4, 19, 20)]
    _, incidents_df, _ = make_source_dfs(
        spark, incidents=[*bronx, make_incident(89, "A"), make_incident(90, "B")]
    )
    pressure_df = area_components.incident_pressure(incidents_df)
    assert values(pressure_df, "borough", "crime_volume_score", "late_night_score") == [
        ("A", 7, 0),
        ("BRONX", 28, 5),
    ]


def test_top_alert_is_latest_highest_weight_subway_alert(spark):
    bronx = [
        make_clean_alert(0, mode="bus", alert_weight=10, header_text="bus"),
        make_clean_alert(0, alert_id="2", header_text="never updated"),
        make_clean_alert(
            0, alert_id="3", header_text="older", updated_at_ts=parse_ts("2025-03-01")
        ),
        make_clean_alert(
            0, alert_id="4", header_text="newer", updated_at_ts=parse_ts("2025-03-02")
        ),
    ]
    *_, alerts_df = make_source_dfs(
        spark,
        alerts=[*bronx, make_clean_alert(0, "NYC"), make_clean_alert(1, "QUEENS")],
    )
    row = get_single_row(area_components.transit_rollup(alerts_df))
    assert (row["top_transit_header"], row["transit_score"]) == ("newer", 13)
    assert (row["subway_alert_count"], row["bus_alert_count"]) == (3, 1)


def test_scores_are_min_max_scaled_and_missing_components_default_to_zero(spark):
    alerts = [
        make_clean_alert(2, "", alert_weight=8),
        make_clean_alert(2, "QUEENS", alert_weight=32),
    ]
    index_df = area_index.area_index(
        *make_source_dfs(spark, incidents=[make_incident(1)], alerts=alerts)
    )
    assert values(
        index_df, "borough", "raw_score", "area_score", "latest_crime_day"
    ) == [
        ("", 4, 38, None),
        ("BRONX", 28, 96, ago(1)),
        ("QUEENS", 16, 67, None),
    ]


def test_tied_boroughs_get_deterministic_scores_and_labels(spark):
    index_df = area_index.area_index(
        *make_source_dfs(
            spark, incidents=[make_incident(0), make_incident(0, "QUEENS")]
        )
    )
    labeled_rows = records(area_index.area_labels(index_df))
    assert len(labeled_rows) == 2
    for row in labeled_rows:
        assert row["area_score"] == 58 + stable_hash(row["borough"]) % 9
        assert (
            row["stamp"] == area_index.STAMPS[stable_hash(f"{row['borough']}none") % 5]
        )
        assert row["signal_phrase"] == area_index.NO_CATEGORY_PHRASE


def test_top_categories_vary_by_borough_and_filtering_preserves_scores(spark):
    signals = [
        make_signal(0, borough, signal_category=category)
        for borough in ("BROOKLYN", "MANHATTAN", "QUEENS")
        for category in ("noise", "noise", "grime")
    ]
    index_df = area_index.area_index(
        *make_source_dfs(spark, signals, [make_incident(0, "QUEENS")])
    )
    labeled_df = area_index.area_labels(index_df)
    rankings_df = area_index.area_rankings(labeled_df)
    assert values(rankings_df, "rank", "borough", "band", "top_signal_category") == [
        (1, "QUEENS", "HIGH", "noise"),
        (2, "BROOKLYN", "MODERATE", "noise"),
        (3, "MANHATTAN", "MODERATE", "grime"),
    ]
    filtered_df = area_index.area_rankings(labeled_df, borough=" manhattan")
    assert values(filtered_df, "rank", "area_score") == [(1, 38)]
    with pytest.raises(ValueError, match="limit"):
        area_index.area_rankings(labeled_df, limit=26)


def test_history_matches_index_as_of_each_day(spark):
    source_dfs = make_source_dfs(
        spark,
        signals=[
            make_signal(3),
            make_signal(3, "QUEENS"),
            make_signal(1, "QUEENS", is_open=True),
        ],
        incidents=[make_incident(1, "QUEENS", hour=23), make_incident(0)],
        alerts=[make_clean_alert(4), make_clean_alert(1, "NYC")],
    )
    history_df = area_index.area_index_history(*source_dfs)
    date_cols = ("signal_date", "complaint_date", "snapshot_date")
    expected = []
    for day in map(ago, range(5)):
        as_of_dfs = [
            df.filter(col(date_col) <= day)
            for df, date_col in zip(source_dfs, date_cols)
        ]
        index_df = area_index.area_index(*as_of_dfs).withColumn("index_date", lit(day))
        expected += records(index_df.select(*history_df.columns))
    assert_same_rows(history_df, expected)


def test_empty_input_returns_empty_index(spark):
    assert area_index.area_index(*make_source_dfs(spark)).isEmpty()
    assert area_index.area_index_history(*make_source_dfs(spark)).isEmpty()
