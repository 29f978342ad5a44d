"""Tests for dashboards, lookups and data quality checks with missing data or edge-case inputs."""

from datetime import date
from pathlib import Path

import pytest

from civicspark import schemas
from civicspark.days import DayRange
from civicspark.operators import (
    incident_map,
    incident_reports,
    quality,
    request_reports,
)
from civicspark.operators.requests import request_fact
from civicspark.plans import dashboards
from civicspark.queries import incidents as incident_queries
from civicspark.schemas import DATE, TEXT, columns
from civicspark.warehouse import MissingTableError, tables
from tests.datasets import create_dataset
from tests.helpers import (
    parse_ts,
    make_df,
    get_single_row,
    records,
    report,
    request,
    values,
)

DAY = date(2025, 3, 2)
MARCH = DayRange(date(2025, 3, 1), date(2025, 3, 31))


def make_incident_fact_df(spark, *rows):
    defaults = {"complaint_date": DAY, "complaint_hour": 0, "borough": "BRONX"}
    return make_df(spark, schemas.INCIDENT_FACT, [defaults | row for row in rows])


def counts(spark, *rows):
    return incident_reports.daily_counts(make_incident_fact_df(spark, *rows))


def test_day_range_cannot_be_empty():
    assert list(DayRange.half_open(DAY, date(2025, 3, 3))) == [DAY]
    with pytest.raises(ValueError, match="after"):
        DayRange.half_open(DAY, DAY)


def test_empty_window_returns_zero_total_and_full_heatmap(spark):
    empty_df = counts(spark)
    overview_df = incident_reports.overview(empty_df)
    assert values(overview_df, "scope", "section", "crime_count") == [
        ("all", "total", 0)
    ]
    assert (
        values(incident_reports.weekday_hour_heatmap(empty_df), "intensity")
        == [0.0] * 168
    )
    assert incident_reports.compute_incident_shares(empty_df).isEmpty()


def test_day_without_named_offense_has_rank_zero(spark):
    daily_df = incident_reports.daily_top_offenses(counts(spark, {}, {}))
    assert values(daily_df, "offense_rank", "day_count", "offense_count") == [
        (0, 2, None)
    ]


@pytest.mark.parametrize(
    ("row", "lead", "basis"),
    [
        (
            {"internal_classification_description": "THEFT"},
            ("offense", "THEFT"),
            "borough",
        ),
        ({"offense_description": "NULL"}, ("borough", "BRONX"), "borough"),
        (
            {"borough": "X", "offense_description": "(NULL)", "law_category": "FELONY"},
            ("law_category", "FELONY"),
            "law_category",
        ),
        ({"borough": "X"}, ("window", "All events"), "window"),
    ],
)
def test_headline_metrics_and_shares_fall_back_to_available_dimension(
    spark, row, lead, basis
):
    counts_df = counts(spark, row)
    empty_census_df = make_df(
        spark, columns(schemas.BOROUGH_MEASURES, borough=TEXT), []
    )
    metrics_df = incident_reports.headline_metrics(
        counts_df, counts_df, empty_census_df
    )
    assert values(metrics_df, "lead_kind", "lead_label", "lead_count") == [(*lead, 1)]
    assert values(
        incident_reports.compute_incident_shares(counts_df), "basis", "share"
    ) == [(basis, 1.0)]


def test_borough_report_is_consistent_with_and_without_filter(spark, tmp_path):
    raw_rows = [
        report("1", "2025-03-02", ofns_desc="THEFT"),
        report("2", "2025-03-01", boro_nm="QUEENS", ofns_desc="FRAUD"),
        report("3", "2025-03-02", boro_nm="BROOKLYN"),
        report("4", "2025-03-01", boro_nm="BROOKLYN", ofns_desc="ARSON"),
        report(
            "5", "2025-03-02", boro_nm="X", ofns_desc="UNKNOWN", law_cat_cd="FELONY"
        ),
        report("6", "2025-03-02", boro_nm="Y"),
        report("7", "2020-01-01", boro_nm="MANHATTAN"),
    ]
    tracts = [
        {"geoid": name, "ntacode": name, "boroname": name}
        for name in ("Queens", "Bronx")
    ]
    census = [tract | {"total_population": 50.0} for tract in tracts]
    data_dir = create_dataset(
        tmp_path, raw_incidents=raw_rows, raw_census=census, raw_crosswalk=tracts
    )
    all_boroughs = records(incident_queries.borough_focus_report(spark, data_dir))
    assert values(
        all_boroughs, "borough", "crime_count", "mix_basis", "lead_label"
    ) == [
        ("BRONX", 1, "borough", "THEFT"),
        ("BROOKLYN", 2, "borough", "BROOKLYN"),
        ("MANHATTAN", 0, None, "All events"),
        ("QUEENS", 1, "borough", "FRAUD"),
        ("X", 1, "law_category", "FELONY"),
        ("Y", 1, "window", "All events"),
    ]

    def run_for_queens(query):
        return get_single_row(query(spark, data_dir, borough=" queens "))

    assert run_for_queens(incident_queries.borough_focus_report) in all_boroughs
    assert (
        run_for_queens(incident_queries.incident_rate_per_100k)["crime_rate_per_100k"]
        == 2000
    )
    assert run_for_queens(incident_queries.filing_mix)["slice_name"] == "QUEENS"
    assert run_for_queens(incident_queries.headline_metrics)["lead_label"] == "FRAUD"


def test_incident_window_never_ends_after_today(spark, tmp_path):
    days = ["2024-12-01", "2024-12-02", "2025-03-01", "2025-03-02"]
    raw_rows = [report(day, day, ofns_desc=day) for day in days]
    data_dir = create_dataset(tmp_path, raw_incidents=raw_rows)
    now = parse_ts("2025-03-01")
    top_offenses_df = incident_queries.top_offenses(spark, data_dir, now=now)
    assert values(top_offenses_df, "offense_label", "period") == list(
        zip(days[1:], ["window", "window", "latest_day"])
    )
    sample_df = incident_queries.stable_map_sample(spark, data_dir, now=now)
    assert values(sample_df, "complaint_id") == days[1:3]
    window = get_single_row(
        incident_queries.latest_incident_window(spark, data_dir, now=now)
    )
    assert [str(value) for value in window.values()] == [*days[1:], "2"]


def test_smaller_sample_is_subset_of_larger_sample(spark):
    incidents_df = make_incident_fact_df(
        spark, {}, *[{"complaint_id": str(n)} for n in range(50)]
    )
    sample_ids = values(
        incident_map.deterministic_sample(incidents_df.repartition(3), 5),
        "complaint_id",
    )
    assert sample_ids[0] is None
    assert set(sample_ids) < set(
        values(incident_map.deterministic_sample(incidents_df, 20), "complaint_id")
    )


def test_map_filters_by_category_and_ignores_unknown_focus_borough(spark):
    rows = [
        ("BRONX", "FELONY"),
        ("QUEENS", "FELONY"),
        ("QUEENS", "VIOLATION"),
        ("X", "FELONY"),
    ]
    incidents_df = make_incident_fact_df(
        spark, *[{"borough": name, "law_category": category} for name, category in rows]
    )
    felonies_df = incident_map.filter_mappable(incidents_df, ["felony"], focus="x")
    assert values(felonies_df, "borough") == ["BRONX", "QUEENS"]
    assert (
        values(incident_map.filter_mappable(incidents_df, focus="queens"), "borough")
        == ["QUEENS"] * 2
    )
    assert incident_map.filter_mappable(incidents_df, []).isEmpty()


def test_family_summary_breaks_ties_by_legend_order(spark):
    offenses = ["THEFT BY FRAUD", "PETIT LARCENY", None]
    rows = [
        {"offense_description": name, "law_category": "FELONY"} for name in offenses
    ]
    summary_df = incident_map.family_summary(
        incident_map.filter_mappable(make_incident_fact_df(spark, *rows))
    )
    assert values(
        summary_df.filter("is_top"), "offense_family", "day_felony_count"
    ) == [("THEFT", 3)]
    assert values(summary_df, "crime_count") == [0, 0, 0, 1, 1, 1]


def test_request_dashboard_falls_back_to_raw_table(spark, warehouse):
    def get_total(window=MARCH):
        overview_df = dashboards.request_overview(
            lambda: warehouse.read(tables.REQUEST_FACT),
            lambda: warehouse.read(tables.RAW_REQUESTS),
            window,
        )
        return values(
            overview_df.filter("section = 'total'"), "source", "complaint_count"
        )

    with pytest.raises(MissingTableError):
        get_total()

    duplicates = [request("1", day) for day in ("2025-02-01", DAY, DAY)]
    raw_df = warehouse.publish(
        tables.RAW_REQUESTS, make_df(spark, "raw_requests", duplicates)
    )
    assert get_total() == [("bronze", 2)]

    warehouse.replace(tables.REQUEST_FACT, request_fact(raw_df))
    assert get_total() == [("gold", 1)]
    assert get_total(DayRange.ending(date(2025, 2, 28), 28)) == [("bronze", 1)]

    # Deliberately corrupt the fact table's Parquet files.
    for path in Path(warehouse.path(tables.REQUEST_FACT)).rglob("*.parquet"):
        path.write_bytes(b"made up for the test")
    assert get_total() == [("bronze", 2)]


@pytest.mark.parametrize(
    "ask",
    [
        lambda df: request_reports.address_lookup(df, "5a"),
        lambda df: request_reports.busiest_boroughs(df, limit=0),
        lambda df: request_reports.build_overview(df, "gold", top=26),
        lambda df: incident_reports.leading_offenses(df, top=0),
        lambda df: incident_map.deterministic_sample(df, size=5001),
    ],
)
def test_rejects_out_of_range_parameters(spark, ask):
    with pytest.raises(ValueError):
        ask(make_df(spark, schemas.REQUEST_FACT, []))


def test_quality_checks_count_nulls_and_duplicates_separately(spark):
    keys = [None, None, "", "a", "a", "a", "A"]
    census_df = make_df(
        spark, columns(tract_geoid=TEXT), [{"tract_geoid": key} for key in keys]
    )
    table_dfs = {
        "clean_census": census_df,
        "request_fact": make_df(spark, schemas.REQUEST_FACT, []),
    }
    assert values(
        quality.check_not_null(table_dfs), "checked_rows", "null_rows", "passed"
    ) == [
        (0, 0, True),
        (0, 0, True),
        (7, 2, False),
    ]
    count_cols = ("checked_rows", "duplicate_keys", "duplicate_rows")
    assert values(quality.check_unique(table_dfs), *count_cols) == [
        (0, 0, 0),
        (5, 1, 3),
    ]


def test_find_date_gaps_groups_consecutive_missing_days(spark):
    days_by_table = {
        "gaps": [1, 1, 4, 6],
        "ahead": [8, 12],
        "whole": [8, 9],
        "future": [12],
    }
    rows = [
        {"table_name": name, "day": date(2025, 3, d)}
        for name in days_by_table
        for d in days_by_table[name]
    ]
    dates_df = make_df(
        spark, columns(table_name=TEXT, day=DATE), [*rows, {"table_name": "undated"}]
    )
    gaps_df = quality.missing_days(dates_df, through=date(2025, 3, 9))
    assert values(
        gaps_df, "table_name", "gap_start", "missing_days", "is_trailing"
    ) == [
        ("ahead", date(2025, 3, 9), 1, True),
        ("gaps", date(2025, 3, 2), 2, False),
        ("gaps", date(2025, 3, 5), 1, False),
        ("gaps", date(2025, 3, 7), 3, True),
    ]
