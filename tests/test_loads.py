"""Tests for raw table loads and the merge into the incident fact table."""

import json
from datetime import date
from pathlib import Path

import pytest

from civicspark.days import DayRange
from civicspark.operators import lookups
from civicspark.operators.incidents import incident_fact
from civicspark.plans import feed_loads, table_loads
from civicspark.plans.merges import merge_incident_fact
from civicspark.warehouse import tables
from tests.helpers import (
    TRUNCATED_JSON,
    make_alert,
    assert_same_rows,
    parse_ts,
    list_data_files,
    make_df,
    make_page,
    make_alert_poll,
    records,
    report,
    request,
    get_rewritten_days,
    stopping_while_replacing_days,
    values,
)

D1, D2, D3, D4, D5, D6 = (f"2025-01-0{day}" for day in range(1, 7))

STORED_REQUESTS = [
    request(f"old {n}", day) for n, day in enumerate([None, D1, D2, D3, D4])
]
REQUEST_PAGES = [
    make_page(
        D5,
        D1,
        D5,
        [request("first", D1), request("withdrawn", D2), request("outside", D5)],
    ),
    make_page(D6, D1, D5, [request("second", D2)]),
    make_page(D6, D1, D5, [request("second", D2)]),
    make_page(D6, D1, D5, []),
    make_page("2025-01-07", D1, D5, [request("refused", D1), request("refused", D4)]),
    make_page("2025-01-07", D1, D5, TRUNCATED_JSON),
]
EXPECTED_REQUEST_KEYS = ["first", "old 0", "old 3", "old 4", "second", "second"]


def seed_table(warehouse, table, rows):
    warehouse.replace(table, make_df(warehouse.spark, table.name, rows))
    return list_data_files(warehouse, table)


def make_incident_page(fetched_at, start, end, rows, source="ytd"):
    return make_page(fetched_at, start, end, rows, source_dataset=source)


def test_landing_reports_row_count_and_errors_and_overwrites_on_rerun(spark, warehouse):
    def land_pages(pages):
        pages_df = make_df(spark, "request_pages", pages)
        landing = feed_loads.land_feed(warehouse, feed_loads.REQUESTS, pages_df)
        partitions = sorted(
            path.name for path in Path(landing.path).glob("outcome=record/*")
        )
        return landing.row_count, values(landing.faults, "page_id"), partitions

    malformed_id = REQUEST_PAGES[-1]["page_id"]
    assert land_pages(REQUEST_PAGES) == (
        6,
        [malformed_id],
        [f"created_day={day}" for day in (D1, D2, D4)],
    )
    assert land_pages(REQUEST_PAGES[1:2]) == (1, [], [f"created_day={D2}"])
    assert land_pages([]) == (0, [], [])


def test_latest_valid_extract_overwrites_only_partitions_it_has_rows_for(
    spark, warehouse
):
    files_before = seed_table(warehouse, tables.RAW_REQUESTS, STORED_REQUESTS)
    load = feed_loads.load_requests(
        warehouse, make_df(spark, "request_pages", REQUEST_PAGES)
    )
    assert (
        values(warehouse.read(tables.RAW_REQUESTS), "unique_key")
        == EXPECTED_REQUEST_KEYS
    )
    assert get_rewritten_days(warehouse, tables.RAW_REQUESTS, files_before) == [D1, D2]
    assert values(load.refused, "fetched_at", "faulty_documents") == [
        (parse_ts("2025-01-07"), 1)
    ]


def test_load_is_idempotent_after_interruption_or_success(spark, warehouse):
    seed_table(warehouse, tables.RAW_REQUESTS, STORED_REQUESTS)
    pages = make_df(spark, "request_pages", REQUEST_PAGES)
    with stopping_while_replacing_days():
        feed_loads.load_requests(warehouse, pages)
    for _ in range(2):
        feed_loads.load_requests(warehouse, pages)
        assert (
            values(warehouse.read(tables.RAW_REQUESTS), "unique_key")
            == EXPECTED_REQUEST_KEYS
        )


def test_already_applied_and_stale_extracts_do_not_rewrite_partitions(spark, warehouse):
    def load_and_get_rewritten_days(*pages):
        files_before = list_data_files(warehouse, tables.RAW_REQUESTS)
        feed_loads.load_requests(warehouse, make_df(spark, "request_pages", pages))
        return get_rewritten_days(warehouse, tables.RAW_REQUESTS, files_before)

    older_page, newer_page_1, newer_page_2 = REQUEST_PAGES[:3]
    seed_table(warehouse, tables.RAW_REQUESTS, STORED_REQUESTS)
    assert load_and_get_rewritten_days(newer_page_1) == [D2]
    assert load_and_get_rewritten_days(older_page) == [D1]
    assert load_and_get_rewritten_days(older_page, newer_page_1) == []
    assert load_and_get_rewritten_days(newer_page_1, newer_page_2) == [D2]
    assert (
        values(warehouse.read(tables.RAW_REQUESTS), "unique_key")
        == EXPECTED_REQUEST_KEYS
    )


def test_rerun_decodes_only_rejected_extracts(spark, warehouse):
    pages = make_df(spark, "request_pages", REQUEST_PAGES)
    first_load = feed_loads.load_requests(warehouse, pages)
    extract_statuses = records(first_load.extracts.drop("rows_per_day"))
    second_load = feed_loads.load_requests(warehouse, pages)
    assert (first_load.landing.row_count, second_load.landing.row_count) == (6, 2)
    assert_same_rows(second_load.extracts.drop("rows_per_day"), extract_statuses)


def test_backfill_rewrites_only_partitions_in_date_range(spark, warehouse):
    files_before = seed_table(warehouse, tables.RAW_REQUESTS, STORED_REQUESTS)
    days = DayRange(date(2025, 1, 2), date(2025, 1, 5))
    pages = make_df(spark, "request_pages", REQUEST_PAGES)
    counts = feed_loads.backfill_requests(warehouse, pages, days)
    expected = [(1, 2, 2, 2), (1, 0, 1, 2), (1, 0, 1, 2), (0, 0, 0, 2)]
    assert values(counts, *counts.columns) == [
        (day, *row) for day, row in zip(days, expected)
    ]
    assert get_rewritten_days(warehouse, tables.RAW_REQUESTS, files_before) == [D2]


INCIDENT_PAGES = [
    make_incident_page(D6, D1, D3, [report("historic", D1)], "historic"),
    make_incident_page(D6, D3, D4, []),
    make_incident_page(D6, D4, D6, [report("ytd", D4), report("ytd", D5)]),
    make_incident_page(D6, D1, D6, [report("unknown source", D3)], "other"),
]


@pytest.mark.parametrize(
    ("narrowed", "kept", "rewritten"),
    [
        ({}, [D3, "None", "historic", "ytd", "ytd"], [D1, D2, D4, D5]),
        (
            {
                "source": "ytd",
                "days": DayRange.half_open(date(2025, 1, 1), date(2025, 1, 5)),
            },
            [D1, D2, D3, "None", "ytd"],
            [D4],
        ),
    ],
)
def test_incident_extract_overwrites_entire_window(
    spark, warehouse, narrowed, kept, rewritten
):
    existing_rows = [report(str(day), day) for day in (None, D1, D2, D3, D4)]
    files_before = seed_table(warehouse, tables.RAW_INCIDENTS, existing_rows)
    feed_loads.load_incidents(
        warehouse, make_df(spark, "incident_pages", INCIDENT_PAGES), **narrowed
    )
    assert values(warehouse.read(tables.RAW_INCIDENTS), "cmplnt_num") == kept
    assert (
        get_rewritten_days(warehouse, tables.RAW_INCIDENTS, files_before) == rewritten
    )


def test_unknown_incident_source_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="source"):
        feed_loads.load_incidents(
            warehouse, make_df(spark, "incident_pages", []), "other"
        )


def test_latest_valid_snapshot_overwrites_or_clears_partition(spark, warehouse):
    seed_table(
        warehouse,
        tables.RAW_ALERTS,
        [make_alert(day, f"{day} 23:00", "A") for day in (D1, D2, D3)],
    )
    polls = [
        make_alert_poll(f"{D1} 06:00", ["subway"]),
        make_alert_poll(f"{D1} 06:00", ["bus"], "bus"),
        make_alert_poll(f"{D1} 18:00", ["refused"]),
        make_alert_poll(f"{D1} 18:00", TRUNCATED_JSON, "bus"),
        make_alert_poll(f"{D2} 06:00", ["cleared"]),
        make_alert_poll(f"{D2} 18:00", []),
        make_alert_poll(f"{D3} 06:00", TRUNCATED_JSON),
    ]
    feed_loads.load_alerts(warehouse, make_df(spark, "alert_feeds", polls))
    assert values(warehouse.read(tables.RAW_ALERTS), "alert_id") == [
        D3,
        "bus",
        "subway",
    ]


def test_malformed_alert_entities_do_not_clear_partitions(spark, warehouse):
    seed_table(
        warehouse,
        tables.RAW_ALERTS,
        [make_alert("stored", day, "A") for day in (D1, D2)],
    )
    polls = [
        make_alert_poll(D1, '{"entity":[{"id":"a"},5,{"id":"b"}]}'),
        make_alert_poll(D2, '{"entity":5}'),
    ]
    load = feed_loads.load_alerts(warehouse, make_df(spark, "alert_feeds", polls))
    assert values(warehouse.read(tables.RAW_ALERTS), "alert_id") == [
        "",
        "a",
        "b",
        "stored",
    ]
    assert values(load.refused, "snapshot_ts") == [parse_ts(D2)]


def test_load_creates_missing_table(spark, warehouse):
    feed_loads.load_alerts(
        warehouse, make_df(spark, "alert_feeds", [make_alert_poll(D1, ["new"])])
    )
    assert values(warehouse.read(tables.RAW_ALERTS), "alert_id") == ["new"]


def test_latest_valid_census_vintage_overwrites_table(spark, warehouse):
    def make_response(vintage, row):
        body = json.dumps([["NAME", "tract"], row])
        return {
            "dataset": "census",
            "vintage": vintage,
            "county_fips": "005",
            "body": body,
        }

    rows = [make_response(year, [str(year), "1"]) for year in (2021, 2022, 2023)]
    responses = make_df(spark, "geo_responses", [*rows, make_response(2023, ["short"])])
    seed_table(warehouse, tables.RAW_CENSUS, [{"name": "stored"}])

    assert table_loads.load_census(warehouse, responses, vintage=2023).loaded is None
    assert values(warehouse.read(tables.RAW_CENSUS), "name") == ["stored"]

    load = table_loads.load_census(warehouse, responses)
    assert (load.loaded, load.row_count) == (2022, 1)
    assert values(warehouse.read(tables.RAW_CENSUS), "name") == ["2022"]
    assert values(load.vintages.filter("is_refused"), "vintage") == [2023]
    landed_partitions = Path(warehouse.root).glob("landing/census/outcome=record/*")
    assert sorted(path.name for path in landed_partitions) == ["year=2021", "year=2022"]


def test_valid_empty_crosswalk_truncates_table(spark, warehouse):
    seed_table(warehouse, tables.RAW_CROSSWALK, [{"geoid": "stored"}])
    bodies = {2010: '[{"geoid": "old"}]', 2020: "[]", 2030: TRUNCATED_JSON}
    rows = [
        {"dataset": "crosswalk", "vintage": year, "body": bodies[year]}
        for year in bodies
    ]
    assert (
        table_loads.load_crosswalk(
            warehouse, make_df(spark, "geo_responses", rows)
        ).loaded
        == 2020
    )
    assert warehouse.read(tables.RAW_CROSSWALK).isEmpty()


@pytest.fixture
def unmerged(spark, warehouse):
    """Return a warehouse with two incident loads not yet merged into the fact table."""
    existing_rows = [
        report("untouched", D1),
        report("moves back", D2, rpt_dt=parse_ts(D2)),
        report("moves back", D4, rpt_dt=parse_ts(D5)),
        report("same", D3),
        report("withdrawn", D4),
        report(None, D5, law_cat_cd="violation"),
    ]
    seed_table(warehouse, tables.RAW_INCIDENTS, existing_rows)
    warehouse.replace(
        tables.INCIDENT_FACT, incident_fact(warehouse.read(tables.RAW_INCIDENTS))
    )
    for page in (
        make_incident_page(D6, D3, D5, [report("same", D3)]),
        make_incident_page(
            D6, D5, D6, [report(None, D5, law_cat_cd="felony"), report("new", D5)]
        ),
    ):
        feed_loads.load_incidents(warehouse, make_df(spark, "incident_pages", [page]))
    return warehouse


def assert_fact_matches_full_rebuild(warehouse):
    rebuilt_fact = incident_fact(warehouse.read(tables.RAW_INCIDENTS))
    assert_same_rows(warehouse.read(tables.INCIDENT_FACT), rebuilt_fact)


@pytest.mark.parametrize("broadcast_limit", [0, lookups.BROADCAST_BYTES])
def test_merge_rewrites_only_changed_partitions(unmerged, monkeypatch, broadcast_limit):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_limit)
    files_before = list_data_files(unmerged, tables.INCIDENT_FACT)
    assert values(
        merge_incident_fact(unmerged), "complaint_id", "change", "new_date"
    ) == [
        (None, "update", date(2025, 1, 5)),
        ("moves back", "update", date(2025, 1, 2)),
        ("new", "insert", date(2025, 1, 5)),
        ("withdrawn", "delete", None),
    ]
    assert_fact_matches_full_rebuild(unmerged)
    assert get_rewritten_days(unmerged, tables.INCIDENT_FACT, files_before) == [
        D2,
        D4,
        D5,
    ]
    assert merge_incident_fact(unmerged).isEmpty()


def test_next_merge_completes_interrupted_merge_and_reports_its_changes(
    spark, unmerged
):
    with stopping_while_replacing_days():
        merge_incident_fact(unmerged)
    replacement_page = make_incident_page(
        "2025-01-07", D5, D6, [report(None, D5), report("newer", D5)]
    )
    feed_loads.load_incidents(
        unmerged, make_df(spark, "incident_pages", [replacement_page])
    )
    with stopping_while_replacing_days():
        merge_incident_fact(unmerged)
    assert values(
        merge_incident_fact(unmerged), "complaint_id", "change", "old_law_category"
    ) == [
        (None, "update", "VIOLATION"),
        ("moves back", "update", None),
        ("newer", "insert", None),
        ("withdrawn", "delete", None),
    ]
    assert_fact_matches_full_rebuild(unmerged)
