"""End-to-end tests for warehouse jobs, run through the CLI as a scheduler would run them."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from civicspark import cli
from civicspark.plans import risk
from civicspark.plans.rebuild import rebuild, get_build_steps
from civicspark.queries.catalog import all_queries
from civicspark.queries.dataset import NOW
from civicspark.session import run_concurrently
from civicspark.warehouse import Warehouse, tables
from civicspark.warehouse.stale_days import get_stale_days
from tests.datasets import create_dataset, read_rows, write_rows
from tests.helpers import (
    make_alert,
    assert_same_rows,
    by_sql,
    list_data_files,
    make_df,
    make_page,
    records,
    report,
    request,
    get_rewritten_days,
    values,
)


def run(command, *args, now=NOW):
    return cli.main([command, *map(str, args), "--now", now.isoformat()])


@pytest.fixture(scope="module")
def built(spark, small_folder, tmp_path_factory):
    """Build a shared warehouse with all tables from the small dataset. Tests may only add to it."""
    root = tmp_path_factory.mktemp("built")
    assert run("import", root, small_folder) == 0
    assert run("rebuild", root) == 0
    return Warehouse(spark, str(root))


def test_build_steps_are_in_dependency_order():
    available_tables = [table.name for table in tables.RAW]
    for step in get_build_steps(NOW):
        assert {table.name for table in step.reads} <= set(available_tables)
        available_tables.append(step.table.name)


def test_rebuild_publishes_all_tables_and_check_results(built, small_folder):
    expected_tables = {step.table.name: step.table for step in get_build_steps(NOW)}
    expected_tables |= {
        "check_not_null": tables.NOT_NULL_CHECKS,
        "check_unique": tables.UNIQUE_CHECKS,
    }
    for name, table in expected_tables.items():
        expected_rows = by_sql(small_folder, name)
        assert_same_rows(
            built.read(table).select(*expected_rows.column_names), expected_rows
        )


def test_queries_run_without_raw_tables(spark, built, small_folder, tmp_path):
    shutil.copytree(
        built.root, tmp_path / "marts", ignore=shutil.ignore_patterns("raw")
    )
    query_names = (
        "address_lookup",
        "area_index_history",
        "area_rankings",
        "check_not_null",
        "headline_metrics",
        "incident_pressure_90d",
        "latest_day_map_points",
        "request_overview",
        "risk_split",
        "signal_category_stats",
        "stable_map_sample",
        "transit_rollup",
    )
    marts_dir = str(tmp_path / "marts")
    queries = all_queries()
    jobs = [
        lambda name=name: queries[name](spark, marts_dir).toArrow()
        for name in query_names
    ]
    for name, result in zip(query_names, run_concurrently(spark, *jobs)):
        assert_same_rows(result, by_sql(small_folder, name))


def test_dashboard_writes_every_panel(built, small_folder, tmp_path):
    assert run("dashboard", built.root, "--output", tmp_path) == 0
    query_by_panel = {
        "overview": "incident_overview",
        "top_offenses": "top_offenses",
        "daily_top_offenses": "daily_top_offenses",
        "rates": "incident_rate_per_100k",
        "map_sample": "stable_map_sample",
    }
    for panel, query_name in query_by_panel.items():
        assert_same_rows(
            pq.read_table(tmp_path / panel), by_sql(small_folder, query_name)
        )


def test_query_accepts_parameters_and_does_not_overwrite_output(built, tmp_path):
    query_args = [
        "borough= bronx",
        "window=2024-11-01..2024-11-30",
        "--output",
        tmp_path / "query",
    ]
    assert run("query", "incident_overview", built.root, *query_args) == 0
    count_sql = """
        SELECT count(*) AS n FROM incident_fact WHERE borough = 'BRONX' AND complaint_month = 11
    """
    assert run("sql", built.root, count_sql, "--output", tmp_path / "sql") == 0
    (count,) = values(pq.read_table(tmp_path / "sql"), "n")
    totals = pq.read_table(tmp_path / "query", filters=[("section", "=", "total")])
    assert values(totals, "scope", "crime_count") == [("BRONX", count), ("all", count)]

    assert run("query", "incident_overview", built.root, *query_args) == 1
    assert run("query", "incident_overview", built.root, "colour=red") == 1


def test_models_train_and_score_in_separate_runs(built, small_folder):
    assert run("score-resolution", built.root) == 1
    assert run("train-risk", built.root, "--trees", 3) == 0
    assert run("score-scenarios", built.root, small_folder) == 0
    for command in ("predict-risk", "train-resolution", "score-resolution"):
        assert run(command, built.root) == 0
    scores_df = built.read(tables.SCENARIO_SCORES).dropna(
        subset=["score", "receipt", "headline"]
    )
    assert scores_df.count() == len(read_rows(small_folder, "risk_scenarios"))
    assert built.read(tables.SCENARIO_TOP_FEATURES).count() == 5
    features_df = built.read(tables.RESOLUTION_FEATURES)
    assert built.read(tables.RESOLUTION_SCORES).count() == features_df.count()


def test_failed_check_skips_downstream_tables_only_when_enabled(spark, warehouse):
    warehouse.replace(
        tables.RAW_REQUESTS, make_df(spark, "raw_requests", [request(None, NOW)])
    )
    result = rebuild(warehouse, NOW, ["dim_geo"], skip_after_failed_check=True)
    assert (result.failed, result.skipped) == (("request_fact",), ("dim_geo",))
    assert not warehouse.has(tables.DIM_GEO)
    assert run("check", warehouse.root) == 1
    failures_df = warehouse.read(tables.NOT_NULL_CHECKS).filter("NOT passed")
    assert values(failures_df, "table_name", "column_name") == [
        ("request_fact", "unique_key")
    ]

    assert run("rebuild", warehouse.root, "--only", "request_fact", "dim_geo") == 0
    assert warehouse.has(tables.DIM_GEO) and not warehouse.has(tables.DIM_BUILDING)
    assert run("rebuild", warehouse.root, "--only", "request_fact", "--strict") == 1
    assert run("rebuild", warehouse.root, "--only", "no_such_table") == 1


def test_failed_refresh_can_be_resumed_or_rerun(warehouse, small_folder, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped by the test")

    def snapshot_tables():
        compared_tables = [
            *tables.RAW,
            tables.INCIDENT_FACT,
            tables.AREA_LABELS,
            tables.RISK_PREDICTIONS,
        ]
        return [
            records(warehouse.read(table).drop("built_at")) for table in compared_tables
        ]

    refresh_args = ("refresh", warehouse.root, small_folder, "--trees", 3)
    assert run("import", warehouse.root, small_folder) == 0
    with monkeypatch.context() as patch:
        patch.setattr(risk, "train", fail)
        assert run(*refresh_args) == 1
    assert warehouse.has(tables.UNIQUE_CHECKS) and not warehouse.has(
        tables.RISK_PREDICTIONS
    )

    assert run(*refresh_args, "--skip", "incidents", "requests", "alerts", "marts") == 0
    resumed_snapshot = snapshot_tables()
    assert run(*refresh_args) == 0
    for actual, expected in zip(snapshot_tables(), resumed_snapshot):
        assert_same_rows(actual, expected)


def test_incremental_merge_matches_full_rebuild(spark, built, small_folder, tmp_path):
    merged = tmp_path / "merged"
    rebuilt = tmp_path / "rebuilt"
    shutil.copytree(built.root, merged)
    incremental_tables = [step.table for step in get_build_steps(NOW) if step.merge]
    files_before = [list_data_files(built, table) for table in incremental_tables]

    new_rows = [request("old", "2020-01-01"), request("undated", None)]
    write_rows(tmp_path / "export", "raw_requests", new_rows)
    assert run("append", merged, "raw_requests", tmp_path / "export") == 0
    refresh_time = NOW + timedelta(days=9)
    assert run("refresh", merged, small_folder, "--trees", 1, now=refresh_time) == 0
    assert run("rebuild", merged, "--incremental", "--only", "request_fact") == 0
    shutil.copytree(merged / "raw", rebuilt / "raw")
    assert (
        run(
            "rebuild",
            rebuilt,
            "--only",
            "request_fact",
            "area_labels",
            now=refresh_time,
        )
        == 0
    )

    merged = Warehouse(spark, merged)
    rebuilt = Warehouse(spark, rebuilt)
    for table in [*incremental_tables, tables.AREA_LABELS]:
        assert_same_rows(
            merged.read(table).drop("built_at"), rebuilt.read(table).drop("built_at")
        )
    for table, files in zip(incremental_tables, files_before):
        assert 0 < len(get_rewritten_days(merged, table, files)) < len(files) / 2
        assert not get_stale_days(merged, table)


def test_import_marks_old_and_new_days_stale_until_rebuild(warehouse, tmp_path):
    for day in ("2025-01-01", "2025-01-02"):
        export_dir = create_dataset(
            tmp_path / day, raw_alerts=[make_alert("1", day, "A")]
        )
        assert run("import", warehouse.root, export_dir, "--only", "raw_alerts") == 0
        stale_days = get_stale_days(warehouse, tables.CLEAN_ALERTS)
        assert run("rebuild", warehouse.root, "--only", "clean_alerts") == 0
    assert stale_days == {date(2025, 1, 1), date(2025, 1, 2)}
    assert not get_stale_days(warehouse, tables.CLEAN_ALERTS)


def test_single_day_refresh_applies_lookback_to_requests(warehouse, tmp_path):
    days = ["2025-03-31", "2025-04-01", "2025-04-03"]
    page_args = ("2025-04-04", "2025-03-01", "2025-04-04")
    inbox = create_dataset(
        tmp_path / "inbox",
        request_pages=[make_page(*page_args, [request(day, day) for day in days])],
        incident_pages=[
            make_page(
                *page_args, [report(day, day) for day in days], source_dataset="ytd"
            )
        ],
    )
    refresh_args = [
        "--days",
        days[-1],
        "--look-back-days",
        3,
        "--skip",
        "marts",
        "training",
        "scoring",
    ]
    assert run("refresh", warehouse.root, inbox, *refresh_args) == 0
    assert values(warehouse.read(tables.RAW_REQUESTS), "unique_key") == days[1:]
    assert values(warehouse.read(tables.RAW_INCIDENTS), "cmplnt_num") == days[2:]

    assert run("load-requests", warehouse.root, inbox, "--days", days[0]) == 0
    assert run("load-incidents", warehouse.root, inbox, "--range", *days[:2]) == 0
    assert values(warehouse.read(tables.RAW_REQUESTS), "unique_key") == days
    assert values(warehouse.read(tables.RAW_INCIDENTS), "cmplnt_num") == days[::2]
    assert warehouse.latest_day(tables.RAW_INCIDENTS) == date(2025, 4, 3)


def test_csv_files_convert_to_one_typed_table(warehouse, tmp_path):
    Path(tmp_path, "a.csv").write_text("BBL,Floors\n1,2\n")
    Path(tmp_path, "b.CSV").write_text('floors,Zone,bbl\n2.5,"R\n6",2\n')
    Path(tmp_path, "notes.txt").write_text("no table")
    assert run("convert-buildings", warehouse.root, tmp_path) == 0
    buildings_df = warehouse.read(tables.BUILDINGS)
    assert buildings_df.dtypes == [
        ("bbl", "bigint"),
        ("floors", "double"),
        ("zone", "string"),
    ]
    assert values(buildings_df, *buildings_df.columns) == [
        (1, 2.0, None),
        (2, 2.5, "R\n6"),
    ]


@pytest.mark.parametrize(
    "command",
    [
        "land incidents",
        "load-alerts",
        "load-census",
        "load-crosswalk",
        "backfill-requests 2025-01-01..2025-01-02",
        "follow-requests",
        "watch-requests",
        "follow-pages",
        "follow-alerts",
    ],
)
def test_command_succeeds_with_empty_inbox(warehouse, tmp_path, command):
    name, *args = command.split()
    warehouse.create(tables.RAW_REQUESTS)
    assert run(name, warehouse.root, create_dataset(tmp_path / "inbox"), *args) == 0


def test_rejects_reversed_date_range(capsys):
    with pytest.raises(SystemExit):
        run("backfill-requests", "warehouse", "inbox", "2025-01-02..2025-01-01")
    assert "is after the last day" in capsys.readouterr().err


def test_queries_are_listed_with_their_parameters(spark, capsys):
    assert run("queries") == 0
    assert "area_rankings(limit, borough)" in capsys.readouterr().out
