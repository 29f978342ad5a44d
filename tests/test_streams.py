"""Tests that streaming output is independent of arrival order, batching and restarts."""

import itertools
import os
import uuid
from datetime import timedelta
from functools import partial

import pytest

from civicspark.sources.inputs import read_stream
from civicspark.streaming import (
    alert_snapshots,
    closed_windows,
    late_requests,
    request_windows,
)
from civicspark.warehouse import tables
from tests import plain
from tests.datasets import write_rows
from tests.helpers import (
    TRUNCATED_JSON,
    assert_same_rows,
    parse_ts,
    list_data_files,
    make_df,
    make_page,
    make_alert_poll,
    request,
    get_rewritten_days,
    stopping_while_replacing_days,
    values,
)

# The file source orders by modification time, so files added in quick succession need unique mtimes.
_file_mtimes = itertools.count(1_700_000_000)


def add_file_atomically(input_dir, name, rows):
    """Add an input file atomically so a running stream never reads a partial write."""
    staging_path = input_dir / f"{name}.parquet" / "_incoming"
    write_rows(staging_path, name, rows)
    os.utime(staging_path, (mtime := next(_file_mtimes), mtime))
    staging_path.rename(staging_path.with_name(f"{uuid.uuid4()}.parquet"))


@pytest.fixture(params=[list, reversed], ids=["in order", "in reverse"])
def deliver(request, spark, tmp_path):
    """Feed batches to a job, restarting it for each and failing it midway through the second."""

    def run(name, batches, start_stream):
        def process_new_files():
            start_stream(read_stream(spark, str(tmp_path), name)).awaitTermination()

        for number, rows in enumerate(request.param(batches)):
            add_file_atomically(tmp_path, name, rows)
            if number == 1:
                with stopping_while_replacing_days():
                    process_new_files()
            process_new_files()

    return run


def test_window_counts_include_late_rows_and_deduplicate_keys(warehouse, deliver):
    batches = [
        [
            request("a", "2025-01-02 10:00"),
            request(None, "2025-01-02 10:01"),
            request("x", None),
        ],
        [request("a", "2025-01-02 10:04:59"), request("a", "2025-01-02 10:05")],
        [request("A", "2025-01-02 10:00"), request(None, "2020-06-30 23:59")],
    ]
    deliver(
        "raw_requests", batches, partial(request_windows.follow_requests, warehouse)
    )
    counts_df = warehouse.read(tables.REQUEST_WINDOWS).drop("batch_ids")
    assert values(counts_df, *counts_df.columns) == [
        (parse_ts("2020-06-30 23:55"), parse_ts("2020-07-01 00:00"), 1, 0),
        (parse_ts("2025-01-02 10:00"), parse_ts("2025-01-02 10:05"), 4, 2),
        (parse_ts("2025-01-02 10:05"), parse_ts("2025-01-02 10:10"), 1, 1),
    ]


def test_running_stream_ingests_new_files(spark, warehouse, tmp_path):
    for key in "ab":
        add_file_atomically(
            tmp_path, "raw_requests", [request(key, "2025-01-02 10:00")]
        )
    requests_df = read_stream(spark, str(tmp_path), "raw_requests", files_per_batch=1)
    query = request_windows.follow_requests(warehouse, requests_df, every="1 second")
    try:
        query.processAllAvailable()
        add_file_atomically(
            tmp_path, "raw_requests", [request("a", "2025-01-02 10:01")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        warehouse.read(tables.REQUEST_WINDOWS), "row_count", "request_count"
    ) == [(3, 2)]


def test_batch_with_only_null_timestamps_is_noop(spark, warehouse):
    warehouse.create(tables.REQUEST_WINDOWS)
    request_windows.process_batch(
        warehouse, make_df(spark, "raw_requests", [request("x", None)]), 0
    )
    assert warehouse.read(tables.REQUEST_WINDOWS).isEmpty()


def test_window_is_emitted_after_watermark_passes(spark, warehouse, tmp_path):
    def ingest_and_get_counts(*events, day="2025-01-02"):
        rows = [request(key, time and f"{day} {time}") for key, time in events]
        add_file_atomically(tmp_path, "raw_requests", rows)
        requests_df = read_stream(spark, str(tmp_path), "raw_requests")
        closed_windows.start_closed_windows_stream(
            warehouse, requests_df, "10 minutes"
        ).awaitTermination()
        return values(
            warehouse.read(tables.CLOSED_WINDOWS), "row_count", "request_count"
        )

    assert (
        ingest_and_get_counts(("a", "10:00"), ("b", "10:12"), ("undated", None)) == []
    )
    assert ingest_and_get_counts(("mistyped", "10:00"), day="2925-01-02") == []
    assert ingest_and_get_counts(("a", "10:04"), (None, "10:01"), ("c", "10:16")) == [
        (3, 1)
    ]
    late_events = (
        ("too late", "10:02"),
        ("window was empty", "09:00"),
        ("just in time", "10:05"),
    )
    assert ingest_and_get_counts(*late_events, ("d", "10:26")) == [
        (1, 1),
        (1, 1),
        (3, 1),
    ]
    assert values(
        warehouse.read(tables.UNCOUNTED_REQUESTS), "unique_key", "reason"
    ) == [
        ("mistyped", "future"),
        ("too late", "late"),
        ("window was empty", "late"),
    ]


def test_backlog_rows_are_either_counted_or_recorded_as_uncounted(
    spark, warehouse, tmp_path
):
    hours_by_batch = [[10], [8, 14], [7, 12], [12, 23]]
    for hours in hours_by_batch:
        add_file_atomically(
            tmp_path,
            "raw_requests",
            [request("a", f"2025-01-02 {h:02}:00") for h in hours],
        )
    requests_df = read_stream(spark, str(tmp_path), "raw_requests", files_per_batch=1)
    closed_windows.start_closed_windows_stream(
        warehouse, requests_df
    ).awaitTermination()
    window_counts = values(
        warehouse.read(tables.CLOSED_WINDOWS), "window_start", "row_count"
    )
    uncounted_times = values(warehouse.read(tables.UNCOUNTED_REQUESTS), "created_date")
    event_times = [
        start for start, row_count in window_counts for _ in range(row_count)
    ] + uncounted_times
    assert (
        uncounted_times
        and sorted(ts.hour for ts in event_times)
        == sorted(sum(hours_by_batch, []))[:-1]
    )


def make_fetched_page(day, *rows):
    return make_page(f"2025-01-{day} 06:00", "2025-01-01", "2025-02-01", list(rows))


STORED_REQUESTS = [
    request("untouched", "2025-01-01", status="stored"),
    request("too old", "2025-01-02", status="stored"),
    request("moves", None, status="stored"),
    request("shares a day", "2025-01-08", status="stored"),
    request(None, "2025-01-08", status="stored"),
]


def test_upsert_keeps_latest_fetched_record_within_lookback(spark, warehouse, deliver):
    batches = [
        [
            make_fetched_page(10, request("moves", "2025-01-09", status="first")),
            make_fetched_page(
                10, request("too old", "2025-01-02"), request("too new", "2025-01-10")
            ),
            make_fetched_page(10, request("oldest", "2025-01-03", status="first")),
            make_page("2025-01-10", "2025-01-01", "2025-02-01", TRUNCATED_JSON),
        ],
        [
            make_fetched_page(
                11,
                request("moves", "2025-01-08", status="second"),
                request(None, "2025-01-08"),
            )
        ],
        [make_fetched_page(11, request(None, "2025-01-08", status="greatest"))],
    ]
    stored_df = make_df(spark, "raw_requests", STORED_REQUESTS * 2)
    deliver(
        "request_pages",
        batches,
        partial(late_requests.follow_pages, warehouse, stored=stored_df),
    )
    assert values(warehouse.read(tables.CURRENT_REQUESTS), "unique_key", "status") == [
        (None, "greatest"),
        ("moves", "second"),
        ("oldest", "first"),
        ("shares a day", "stored"),
        ("too old", "stored"),
        ("untouched", "stored"),
    ]


def test_upsert_rewrites_only_changed_partitions_and_replay_is_noop(spark, warehouse):
    table = tables.CURRENT_REQUESTS
    warehouse.replace(table, make_df(spark, table.schema, STORED_REQUESTS))
    pages_df = make_df(
        spark,
        "request_pages",
        [make_fetched_page(10, request("too old", "2025-01-09"))],
    )
    for expected_days in (["2025-01-02", "2025-01-09"], []):
        files_before = list_data_files(warehouse, table)
        late_requests.process_batch(warehouse, pages_df, 0)
        assert get_rewritten_days(warehouse, table, files_before) == expected_days


def test_keeps_latest_readable_snapshot_per_day(warehouse, deliver):
    duplicate_poll = make_alert_poll("2025-01-01 18:00", ["subway", "subway"])
    batches = [
        [
            make_alert_poll("2025-01-01 06:00", ["older"]),
            make_alert_poll("2025-01-02 06:00", ["cleared"]),
        ],
        [
            duplicate_poll,
            make_alert_poll("2025-01-02 18:00", []),
            make_alert_poll("2025-01-01 23:00", TRUNCATED_JSON),
        ],
        [
            duplicate_poll,
            make_alert_poll("2025-01-01 18:00", ["bus"], "bus"),
            make_alert_poll("2025-01-03", TRUNCATED_JSON),
        ],
    ]
    deliver("alert_feeds", batches, partial(alert_snapshots.follow_alerts, warehouse))
    snapshots_df = warehouse.read(tables.ALERT_SNAPSHOTS)
    assert values(snapshots_df, "alert_id") == ["bus", "subway", "subway"]
    assert_same_rows(
        snapshots_df,
        plain.get_latest_snapshots([*batches[0], *batches[1], *batches[2][1:]]),
    )


def get_window_start(number):
    return parse_ts("2025-01-09") + timedelta(minutes=5 * number)


def many_requests(number):
    return [request(f"{number}-{i:03}", get_window_start(number)) for i in range(500)]


def pages_of_a_later_day(number):
    rows = [
        row | {"created_date": parse_ts(f"2025-01-1{number}")}
        for row in many_requests(number)
    ]
    return [make_fetched_page(11 + number, *rows)]


def later_poll(number):
    return [make_alert_poll(str(get_window_start(number)), list(range(500)))]


@pytest.mark.parametrize(
    ("job", "name", "make_batch"),
    [
        (request_windows, "raw_requests", many_requests),
        (late_requests, "request_pages", pages_of_a_later_day),
        (alert_snapshots, "alert_feeds", later_poll),
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, warehouse, job, name, make_batch
):
    def get_total_input_records():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(name))
        stage_ids = {
            stage_id for job_info in job_infos for stage_id in job_info.stageIds
        }
        return sum(
            sc.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    warehouse.create(job.TABLE)
    cumulative_reads = []
    spark.sparkContext.setJobGroup(name, "batches whose reads are counted")
    for batch_id in range(4):
        job.process_batch(
            warehouse, make_df(spark, name, make_batch(batch_id)), batch_id
        )
        cumulative_reads.append(get_total_input_records())
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    baseline_reads, *later_reads = (
        after - before for before, after in itertools.pairwise(cumulative_reads)
    )
    assert 500 <= max(later_reads) < baseline_reads + 50
