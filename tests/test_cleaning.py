"""Tests for transforming raw rows into facts, signals, alerts and demographics."""

from datetime import date

import pytest

from civicspark import schemas
from civicspark.operators import alerts, demographics, incidents, marts, requests
from civicspark.session import run_concurrently
from civicspark.sources.inputs import read_table
from tests.helpers import (
    make_alert,
    assert_same_rows,
    parse_ts,
    make_df,
    get_single_row,
    report,
    request,
    values,
)

NOW = parse_ts("2025-01-10 12:00")


def test_request_dedup_keeps_latest_created_and_breaks_ties_by_greatest_value(spark):
    rows = [
        request("1", "2025-01-02", agency="a"),
        request("1", "2025-01-01", agency="z"),
        request("2", "2025-01-01", agency=None, borough="z"),
        request("2", "2025-01-01", agency="B"),
        request("2", "2025-01-01", agency="a"),
        request(None, None, agency="undated"),
        request(None, "2025-01-01", agency="dated"),
        request(" 1", None, agency=" \xe9\t"),
    ]
    fact_df = requests.request_fact(make_df(spark, "raw_requests", rows))
    assert values(fact_df, "unique_key", "agency") == [
        (None, "DATED"),
        (" 1", "\xc9"),
        ("1", "A"),
        ("2", "A"),
    ]


def test_only_null_borough_becomes_unknown(spark):
    rows = [
        request(str(n), None, borough=name) for n, name in enumerate([None, " ", "n/a"])
    ]
    fact_df = requests.request_fact(make_df(spark, "raw_requests", rows))
    assert values(fact_df, "borough") == ["", "N/A", "UNKNOWN"]


@pytest.mark.parametrize(
    ("table", "clean"),
    [
        ("raw_requests", requests.request_fact),
        (
            "raw_requests",
            lambda raw_df, columns=None: requests.street_signals(raw_df, NOW, columns),
        ),
        ("raw_incidents", incidents.incident_fact),
    ],
)
def test_single_column_projection_matches_full_result(
    spark, rough_folder, table, clean
):
    raw_df = read_table(spark, rough_folder, table)
    full_result = clean(raw_df).toArrow()
    projections = run_concurrently(
        spark, *[clean(raw_df, [name]).toArrow for name in full_result.column_names]
    )
    for name, projection in zip(full_result.column_names, projections):
        assert projection[name].sort().equals(full_result[name].sort()), name


def test_first_matching_rule_sets_signal_category(spark):
    categories = {
        "Noise - Street/Sidewalk": "noise",
        "\xa0derelict vehicle ": "parking",
        "Derelict Vehicles": None,
        "Street Light Condition": "lights_and_signals",
        "Rodent": "grime",
        "Sidewalk Condition": "street_condition",
        "Homeless Person Assistance": "public_space",
    }
    rows = [
        request(complaint, "2025-01-01", complaint_type=complaint)
        for complaint in [*categories, None]
    ]
    signals_df = requests.street_signals(make_df(spark, "raw_requests", rows), NOW)
    actual = dict(values(signals_df, "unique_key", "signal_category"))
    assert actual == {
        complaint: category for complaint, category in categories.items() if category
    }


def test_signals_are_filtered_before_deduplication(spark):
    rows = [
        request("1", "2025-01-10", borough="", status=None),
        request("1", "2025-01-11", borough="Unspecified"),
        request(
            "2",
            "2025-01-01",
            status=" cancelled",
            closed_date=parse_ts("2025-01-01 02:59"),
        ),
        request("3", "2025-01-01", borough=None),
        request("4", None),
    ]
    signals_df = requests.street_signals(make_df(spark, "raw_requests", rows), NOW)
    assert values(
        signals_df, "unique_key", "borough", "descriptor", "is_open", "age_hours"
    ) == [
        ("1", "", "", True, 12),
        ("2", "BRONX", "", False, 2),
    ]


EDGE_CASE_REPORTS = [
    report("corner", "2025-01-01", latitude=40.45, longitude=-74.30),
    report("moved", "2025-01-01", rpt_dt=parse_ts("2025-01-02")),
    report("moved", "2025-01-05", rpt_dt=parse_ts("2025-01-09"), latitude=0.0),
    report(
        "again", "2025-01-04", rpt_dt=parse_ts("2025-01-05"), source_dataset="historic"
    ),
    report("again", "2025-01-06", rpt_dt=None),
    report("nowhere", "2025-01-01", boro_nm=" (null)"),
    report("no point", "2025-01-01", longitude=None),
    report("not a number", "2025-01-01", latitude=float("nan")),
    report("undated", None),
]


def test_incidents_are_filtered_before_keeping_latest_report(spark):
    fact_df = incidents.incident_fact(
        make_df(spark, "raw_incidents", EDGE_CASE_REPORTS)
    )
    assert values(
        fact_df, "complaint_id", "complaint_date", "complaint_day_of_week"
    ) == [
        ("again", date(2025, 1, 4), 7),
        ("corner", date(2025, 1, 1), 4),
        ("moved", date(2025, 1, 1), 4),
    ]


def test_latest_day_is_computed_after_deduplication(spark):
    rows = [
        report(None, "2025-01-05"),
        report("older", "2025-01-04"),
        report("moved back", "2025-01-01", rpt_dt=parse_ts("2025-01-09")),
        report("moved back", "2025-01-05", rpt_dt=parse_ts("2025-01-08")),
        report("moved back", "2025-01-06", rpt_dt=parse_ts("2025-01-07")),
    ]
    raw_df = make_df(spark, "raw_incidents", rows)
    latest_df = incidents.get_recent_incidents(
        raw_df, ["complaint_id", "complaint_date"], 1
    )
    assert values(latest_df, *latest_df.columns) == [(None, date(2025, 1, 5))]


def test_reconciliation_accounts_for_every_raw_report(spark):
    counts_df = incidents.reconcile_row_counts(
        make_df(spark, "raw_incidents", EDGE_CASE_REPORTS)
    )
    assert values(counts_df, *counts_df.columns) == [
        ("historic", 1, 0, 0, 0, 0, 1),
        ("ytd", 8, 1, 3, 1, 1, 2),
    ]


def test_routes_map_to_boroughs_by_transit_mode(spark):
    rows = [
        make_alert("1", "2025-01-01", " 6X ,FX,,si,"),
        make_alert("2", "2025-01-01", "Bx12,BxM1,6X", mode="bus"),
        make_alert("3", "2025-01-01", "A", mode="Subway"),
        make_alert("4", "2025-01-01", None),
        make_alert(None, "2025-01-01", "A"),
    ]
    clean_df = alerts.clean_alerts(make_df(spark, "raw_alerts", rows))
    assert values(clean_df, "alert_id", "route_id", "borough_hint") == [
        ("1", "6", "BRONX"),
        ("1", "6", "MANHATTAN"),
        ("1", "FX", "NYC"),
        ("1", "si", "NYC"),
        ("2", "6X", "NYC"),
        ("2", "Bx12", "BRONX"),
        ("2", "BxM1", "NYC"),
        ("3", "A", "NYC"),
    ]


def test_alert_type_takes_precedence_over_header(spark):
    cases = [
        ("Planned - DELAYS", None),
        ("Planned - Suspended", "Service suspended"),
        ("Service Change", None),
        (" ", "No trains"),
        (None, None),
    ]
    rows = [
        make_alert(
            str(n), "2025-01-01", "SI", alert_type=alert_type, header_text=header
        )
        for n, (alert_type, header) in enumerate(cases)
    ]
    clean_df = alerts.clean_alerts(make_df(spark, "raw_alerts", rows))
    assert [weight for _, weight in values(clean_df, "alert_id", "alert_weight")] == [
        8,
        3,
        6,
        10,
        5,
    ]


def test_alert_dedup_keeps_latest_update_per_day(spark):
    rows = [
        make_alert(
            "",
            "2025-01-01 06:00",
            "SI",
            header_text="updated",
            updated_at_ts=parse_ts("2025-01-01"),
        ),
        make_alert("", "2025-01-01 18:00", "SI,SI", header_text="never updated"),
        make_alert("", "2025-01-02 06:00", "SI", header_text="next day"),
        make_alert("", "2025-01-03 06:00", " ,", header_text="no route"),
    ]
    raw_df = make_df(spark, "raw_alerts", rows)
    assert values(alerts.clean_alerts(raw_df), "header_text") == ["next day", "updated"]
    assert values(
        alerts.clean_alerts(alerts.filter_latest_alert_day(raw_df)), "header_text"
    ) == ["next day"]


def neighborhoods(spark, tracts):
    census = [{"geoid": str(n)} | tract for n, tract in enumerate(tracts)]
    crosswalk = [
        {"geoid": tract["geoid"], "ntacode": "BX01", "boroname": "Bronx"}
        for tract in census
    ]
    return demographics.neighborhood_demographics(
        demographics.clean_census(
            make_df(spark, "raw_census", [*census, {"geoid": "unmatched"}])
        ),
        demographics.clean_crosswalk(
            make_df(spark, "raw_crosswalk", [*crosswalk, {"ntacode": "none"}])
        ),
    )


def test_tract_with_missing_income_counts_in_denominator(spark):
    tracts = [
        {"total_population": 1000.0, "median_household_income": income}
        for income in (80_000.0, -666_666_666.0)
    ]
    row = get_single_row(neighborhoods(spark, tracts))
    assert (row["tract_count"], row["approx_median_household_income"]) == (2, 40_000.0)


def test_zero_population_neighborhood_has_null_ratios(spark):
    unpopulated_df = neighborhoods(
        spark, [dict.fromkeys(schemas.CENSUS_VARIABLES, 0.0)]
    )
    assert values(unpopulated_df, "poverty_rate", "approx_median_gross_rent") == [
        (None, None)
    ]
    assert values(
        demographics.borough_demographics(unpopulated_df), "borough", "renter_share"
    ) == [("BRONX", None)]
    assert demographics.borough_income_preview(unpopulated_df).isEmpty()


def test_duplicate_buildings_do_not_cause_join_fanout(spark):
    fact_rows = [
        {"bbl": "12", "complaint_type": complaint_type, "resolution_hours": hours}
        for complaint_type, hours in [("B", -2), ("A", 6), (None, None), (None, None)]
    ]
    buildings = [
        {"bbl": 12, "unitsres": 8},
        {"bbl": 12, "unitsres": 2, "yearbuilt": 1930},
    ]
    profiles_df = marts.building_request_profile(
        make_df(spark, schemas.REQUEST_FACT, [*fact_rows, {"bbl": "012"}, {}]),
        make_df(spark, schemas.BUILDINGS, [*buildings, {"bbl": 99}, {}]),
    )
    expected = [
        ("12", 4, "A", 2.0, True, 8, 1930, 0.5),
        ("012", 1, None, None, False, *[None] * 3),
    ]
    assert_same_rows(
        profiles_df, [dict(zip(profiles_df.columns, row)) for row in expected]
    )
