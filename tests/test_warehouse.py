"""Tests for warehouse tables, shared storage and size-aware key set joins."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from civicspark import session
from civicspark.operators import lookups
from civicspark.schemas import TEXT, columns
from civicspark.warehouse import MissingTableError, Warehouse, tables
from tests.helpers import list_data_files, make_df, request, get_rewritten_days, values

RAW = tables.RAW_REQUESTS


def make_requests_df(spark, *days):
    return make_df(spark, "raw_requests", [request(str(day), day) for day in days])


def test_table_is_missing_until_created(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(RAW)
    warehouse.create(RAW)
    assert warehouse.read(RAW).schema == RAW.schema
    assert warehouse.latest_day(RAW) is None
    assert warehouse.scan_latest(RAW, 7).isEmpty()


def test_rows_are_partitioned_by_day_and_sorted_by_cluster_columns(spark, warehouse):
    rows = [request(name, "2025-01-01 23:59", borough=name) for name in "CADB"]
    warehouse.replace(RAW, make_df(spark, "raw_requests", rows).repartition(4))
    (path,) = Path(warehouse.path(RAW)).glob("created_day=2025-01-01/*.parquet")
    assert pq.read_table(path)["borough"].to_pylist() == list("ABCD")


def test_replacing_table_removes_old_partitions(spark, warehouse):
    warehouse.replace(RAW, make_requests_df(spark, "2025-01-01"))
    stored_df = warehouse.publish(RAW, make_requests_df(spark, "2025-01-02"))
    assert values(stored_df, "unique_key") == ["2025-01-02"]


def test_failed_replace_preserves_existing_table(spark, warehouse):
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('stopped by the test')) AS id"
    )
    table = tables.DIM_GEO
    with pytest.raises(Exception, match="stopped by"):
        warehouse.replace(table, failing_df)
    assert not warehouse.has(table)
    for row_count in (1, 2, 3):
        warehouse.replace(table, spark.range(row_count))
        with pytest.raises(Exception, match="stopped by"):
            warehouse.replace(table, failing_df)
        warehouse.create(table)
        assert warehouse.read(table).count() == row_count


def test_replace_days_leaves_other_partitions_untouched(spark, warehouse):
    warehouse.replace(
        RAW, make_requests_df(spark, None, "2025-01-01", "2025-01-02", "2025-01-03")
    )
    files_before = list_data_files(warehouse, RAW)
    days_to_clear = [date(2025, 1, 3), date(2025, 1, 9)]
    warehouse.replace_days(
        RAW, make_requests_df(spark, "2025-01-02 08:00"), days_to_clear
    )
    assert get_rewritten_days(warehouse, RAW, files_before) == [
        "2025-01-02",
        "2025-01-03",
    ]
    assert values(warehouse.read(RAW), "unique_key") == [
        "2025-01-01",
        "2025-01-02 08:00",
        "None",
    ]
    assert values(warehouse.scan(RAW, [None]), "unique_key") == ["None"]
    assert warehouse.latest_day(RAW) == date(2025, 1, 2)


def test_registers_tables_as_views(spark, warehouse):
    warehouse.replace(RAW, make_requests_df(spark, "2025-01-01"))
    assert warehouse.create_views() == ["raw_requests"]
    assert spark.sql("SELECT count(*) FROM raw_requests").first()[0] == 1


@pytest.mark.parametrize("limit", [0, lookups.BROADCAST_BYTES])
@pytest.mark.parametrize("wanted", [[], [None], [None, "a", "c"]])
def test_key_set_joins_match_with_and_without_broadcast(
    spark, monkeypatch, limit, wanted
):
    def make_keys_df(keys):
        return make_df(spark, columns(key=TEXT), [{"key": key} for key in keys])

    monkeypatch.setattr(lookups, "BROADCAST_BYTES", limit)
    input_keys = [None, "", "a", "a", "b"]
    key_set = lookups.KeySet(make_keys_df(wanted * 2), "key")
    matched_df = key_set.rows_of(make_keys_df(input_keys), "key")
    unmatched_df = key_set.rows_not_of(make_keys_df(input_keys), "key")
    assert values(matched_df, "key") == [key for key in input_keys if key in wanted]
    assert values(unmatched_df, "key") == [
        key for key in input_keys if key not in wanted
    ]


def test_outlier_key_does_not_widen_other_key_ranges(spark):
    keys_df = (
        spark.range(59_000, 60_000)
        .union(spark.range(10_000, 10_001))
        .selectExpr("string(id)")
    )
    ranges = sorted(lookups.KeySet(keys_df, "id").ranges)
    assert (ranges[0], ranges[1][0], ranges[-1][1]) == (
        ("10000", "10000"),
        "59000",
        "59999",
    )


def test_scratch_warehouses_use_unique_paths_under_checkpoint_dir(spark):
    first = Warehouse.scratch(spark)
    second = Warehouse.scratch(spark)
    assert first.root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert first.root != second.root


def test_cluster_requires_configured_shared_storage():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="shared storage"):
        session.shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_concurrent_jobs_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
