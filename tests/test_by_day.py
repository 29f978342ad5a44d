"""Deduplicating and partitioning by day in a single shuffle gives the same tables at lower cost."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, date_add, greatest, lit

from civicspark import schemas
from civicspark.operators import relational
from civicspark.operators.relational import (
    deduplicate_by_key,
    deduplicate_and_partition_by_day,
)
from civicspark.operators.requests import request_fact
from civicspark.plans.rebuild import rebuild
from civicspark.queries.dataset import NOW
from civicspark.sources.inputs import read_stream
from civicspark.streaming.late_requests import follow_pages
from civicspark.warehouse import Warehouse, tables
from tests.datasets import create_dataset
from tests.helpers import (
    make_alert,
    assert_same_rows,
    parse_ts,
    list_data_files,
    make_df,
    report,
    request,
    values,
)
from tests.test_plans import make_duplicate_rows_df, count_shuffled_rows

RECORD_SCHEMA = schemas.columns(
    key=schemas.TEXT, sent=schemas.LONG, made=schemas.TIMESTAMP, note=schemas.TEXT
)
DAYS = ["2025-01-01", "2025-01-02", "2025-01-03"]


@pytest.fixture
def shuffles(monkeypatch):
    """Capture the Exchange partitioning types in each write's plan, keyed by table name."""
    exchanges, original_writer = {}, Warehouse._writer

    def writer_spy(warehouse, table, *args):
        writer = original_writer(warehouse, table, *args)
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        exchanges[table.name] = re.findall(r"- Exchange (\w+)", plan)
        return writer

    monkeypatch.setattr(Warehouse, "_writer", writer_spy)
    return exchanges


@pytest.mark.parametrize("hot_copies", [5, relational.HOT_KEY_COPIES])
@pytest.mark.parametrize(
    "order", [["key", "made", "note", "sent"], ["sent", "made", "note"]]
)
def test_matches_dedup_by_key_with_nulls_ties_and_date_changes(
    spark, monkeypatch, order, hot_copies
):
    monkeypatch.setattr(relational, "HOT_KEY_COPIES", hot_copies)
    monkeypatch.setattr(relational, "_MOST_HOT_KEYS", 10)
    rng = random.Random(3)
    choices = {
        "key": [*[None] * 5, "", *map(str, range(150))],
        "sent": [None, 1, 2],
        "made": [
            None,
            *[parse_ts("1969-12-31") + timedelta(hours=12 * n) for n in range(6)],
        ],
        "note": [None, "", "a", "b"],
    }
    rows = [
        {name: rng.choice(options) for name, options in choices.items()}
        for _ in range(500)
    ]
    df = make_df(spark, RECORD_SCHEMA, rows + rows[:50])
    deduped_df = deduplicate_and_partition_by_day(df, ["key"], order, "made")
    assert deduped_df.schema == df.schema
    assert_same_rows(deduped_df, deduplicate_by_key(df, ["key"], order))


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_and_partition_by_day(
        make_df(spark, RECORD_SCHEMA, []), ["key"], ["made"], "made"
    ).isEmpty()


@pytest.mark.parametrize("key", ["hot", None])
def test_hot_key_shuffles_one_row_per_task_plus_final_row(spark, key):
    df = make_duplicate_rows_df(spark, "raw_requests", request(key, DAYS[0]), 20_000)
    deduped_df = deduplicate_and_partition_by_day(
        df, ["unique_key"], df.columns, "created_date"
    )
    assert count_shuffled_rows(deduped_df, "status") == 4 + 1
    assert values(deduped_df, "unique_key") == [key]


def test_skewed_day_is_written_by_more_tasks_than_small_days(spark, warehouse):
    day = date_add(lit(DAYS[0]), greatest(col("id").cast("int") % 40 - 37, lit(0)))
    column_exprs = {
        "unique_key": col("id").cast("string"),
        "created_date": day.cast("timestamp"),
    }
    df = relational.conform_to_schema(
        spark.range(20_000).withColumns(column_exprs), schemas.RAW_REQUESTS
    )
    deduped_df = deduplicate_and_partition_by_day(
        df, ["unique_key"], df.columns, "created_date"
    )
    warehouse.replace(tables.RAW_REQUESTS, deduped_df, gathered=True)
    skewed_file_count, *other_file_counts = (
        len(list_data_files(warehouse, tables.RAW_REQUESTS)[day]) for day in DAYS
    )
    assert skewed_file_count >= 4 and max(other_file_counts) <= 2
    assert warehouse.read(tables.RAW_REQUESTS).count() == 20_000


@pytest.mark.parametrize(
    ("table", "raw", "make", "days"),
    [
        (tables.INCIDENT_FACT, "raw_incidents", report, DAYS[-1:]),
        (tables.REQUEST_FACT, "raw_requests", request, DAYS[-1:]),
        (tables.STREET_SIGNALS, "raw_requests", request, DAYS[-1:]),
        (
            tables.CLEAN_ALERTS,
            "raw_alerts",
            lambda key, day: make_alert(key, day, "SI"),
            DAYS,
        ),
    ],
)
def test_rebuild_shuffles_full_rows_once(
    spark, warehouse, shuffles, table, raw, make, days
):
    raw_df = make_df(spark, raw, [make("moves", day) for day in DAYS * 2])
    warehouse.replace(tables.BY_NAME[raw], raw_df)
    rebuild(warehouse, NOW, [table.name])
    assert shuffles[table.name] == ["rangepartitioning"]
    assert list(map(str, values(warehouse.read(table), table.day))) == days


def test_rebuild_matches_request_fact_for_edge_case_rows(spark, warehouse):
    variants = [
        {"borough": "A", "status": "Z"},
        {"borough": "Z", "status": "A"},
        {"borough": None},
    ]
    dates = {
        None: [None, *DAYS],
        "": DAYS[:1],
        "undated": [None],
        "dated once": [None, DAYS[0]],
    }
    rows = [
        request(key, day, **variant)
        for key in dates
        for day in dates[key]
        for variant in variants
    ]
    raw_df = make_df(spark, "raw_requests", rows * 2)
    rebuild(warehouse, NOW, ["request_fact"], {"raw_requests": raw_df})
    assert_same_rows(warehouse.read(tables.REQUEST_FACT), request_fact(raw_df))
    assert values(warehouse.read(tables.REQUEST_FACT), "borough") == ["A"] * len(dates)


def test_stream_shuffles_stored_requests_once(spark, warehouse, shuffles, tmp_path):
    dates = {None: [None, *DAYS], "undated": [None], "dated once": [None, DAYS[0]]}
    rows = [
        request(key, day, status=status)
        for key in dates
        for day in dates[key]
        for status in "ABB"
    ]
    pages_df = read_stream(spark, create_dataset(tmp_path / "inbox"), "request_pages")
    follow_pages(
        warehouse, pages_df, make_df(spark, "raw_requests", rows)
    ).awaitTermination()
    current_df = warehouse.read(tables.CURRENT_REQUESTS)
    assert shuffles["current_requests"] == ["rangepartitioning"]
    assert values(current_df, "unique_key", "created_date", "status", "fetched_at") == [
        (None, parse_ts(DAYS[-1]), "B", None),
        ("dated once", parse_ts(DAYS[0]), "B", None),
        ("undated", None, "B", None),
    ]
