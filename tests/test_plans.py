"""Tests for the physical plan properties required to run at scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, uuid, when

from civicspark import schemas
from civicspark.operators import demographics, lookups, scenarios
from civicspark.operators.alerts import clean_alerts
from civicspark.operators.incidents import incident_fact
from civicspark.operators.relational import conform_to_schema, rank_rows
from civicspark.operators.requests import request_fact
from civicspark.plans.dashboards import read_published_incidents
from civicspark.queries.catalog import all_queries
from civicspark.queries.dataset import Dataset
from civicspark.sources.csv_files import read_csv_folder
from civicspark.sources.inputs import read_table
from civicspark.sources.json_pages import decode_request_pages
from civicspark.warehouse import tables
from tests.datasets import create_dataset
from tests.helpers import make_alert, list_data_files, make_df, report, request, values


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan()


def count_shuffled_rows(df, column=None):
    """Run a query and count shuffled rows, optionally only in shuffles containing `column`."""

    def count_records_written(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        is_matching_shuffle = metric.isDefined() and column in (
            None,
            *node.schema().fieldNames(),
        )
        node_records = metric.get().value() if is_matching_shuffle else 0
        return node_records + sum(
            count_records_written(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return count_records_written(get_executed_plan(df))


def make_duplicate_rows_df(spark, table_name, row, count):
    """Return `count` copies of a row in four partitions, built to prevent constant folding."""
    columns = [
        when(col("id") >= 0, value).alias(column) for column, value in row.items()
    ]
    return conform_to_schema(
        spark.range(count, numPartitions=4).select(*columns), schemas.INPUTS[table_name]
    )


@pytest.fixture
def setting(spark):
    """Yield a function that sets Spark config values for the duration of one test."""
    overridden_keys = []

    def set_conf(key, value):
        spark.conf.set(key, value)
        overridden_keys.append(key)

    set_conf("spark.sql.maxMetadataStringLength", "10000")
    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "name",
    [
        "area_index_history",
        "area_rankings",
        "borough_focus_report",
        "building_request_profile",
        "check_not_null",
        "explain_scenario_scores",
        "headline_metrics",
        "relevant_headlines",
        "scenario_area_context",
        "scenario_calibration",
        "weekday_hour_heatmap",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_folder, name):
    plan = get_executed_plan(all_queries()[name](spark, small_folder)).toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


@pytest.mark.parametrize(
    ("name", "row", "clean"),
    [
        ("raw_requests", request("hot", "2025-01-01"), request_fact),
        ("raw_incidents", report("hot", "2025-01-01"), incident_fact),
        ("raw_alerts", make_alert("hot", "2025-01-01", "SI"), clean_alerts),
    ],
)
def test_deduplicating_skewed_key_shuffles_one_row_per_task(spark, name, row, clean):
    assert (
        count_shuffled_rows(clean(make_duplicate_rows_df(spark, name, row, 20_000)))
        == 4
    )


def test_full_request_rows_are_shuffled_only_for_conflicts_or_lookup_candidates(
    spark, tmp_path
):
    day = "2025-01-01"
    consistent_rows = [
        request(str(n // 2), day, resolution_description=str(n)) for n in range(400)
    ]
    variants = [{"borough": "A", "status": "Z"}, {"borough": "Z", "status": "A"}]
    conflicting_rows = [
        request(key, day, **variant) for key in (None, "tied") for variant in variants
    ]
    addresses = [
        ("moved", day, "1 Elm St"),
        ("moved", "2025-01-02", None),
        ("here", day, "1 ELM ST"),
    ]
    address_rows = [
        request(key, created, incident_address=address)
        for key, created, address in addresses
    ]
    folder = create_dataset(
        tmp_path, raw_requests=consistent_rows + conflicting_rows + address_rows
    )

    boroughs = all_queries()["busiest_boroughs"](spark, folder)
    assert count_shuffled_rows(boroughs, "resolution_description") == 2
    assert values(boroughs, "borough", "complaints") == [("A", 2), ("BRONX", 202)]
    address_matches = all_queries()["address_lookup"](spark, folder, "1 elm st")
    assert count_shuffled_rows(address_matches, "unique_key") == 2
    assert values(address_matches, "complaint_count") == [1]


def test_label_columns_are_shuffled_only_for_recent_incidents(spark, tmp_path):
    reports = [
        report(str(n), "2025-01-01" if n < 5 else "2020-01-01") for n in range(200)
    ]
    dataset = Dataset(spark, create_dataset(tmp_path, raw_incidents=reports))
    assert (
        count_shuffled_rows(dataset.incidents("borough", latest_days=90), "boro_nm")
        == 5
    )


@pytest.mark.parametrize(
    "expand",
    [
        lambda spark, folder: Dataset(spark, folder).hourly_panel(),
        all_queries()["area_index_history"],
    ],
)
def test_date_spine_is_not_exploded_in_single_partition(spark, small_folder, expand):
    plan = get_executed_plan(expand(spark, small_folder)).toString()
    nodes = re.findall(r"- (Generate|Exchange SinglePartition|Exchange|Subquery)", plan)
    assert "Generate" in nodes
    assert ("Generate", "Exchange SinglePartition") not in zip(nodes, nodes[1:])


def test_duplicate_tracts_count_per_pair_without_join_explosion(spark):
    census = make_duplicate_rows_df(
        spark, "raw_census", {"geoid": "1", "total_population": 2.0}, 100_000
    )
    crosswalk = make_duplicate_rows_df(
        spark, "raw_crosswalk", {"geoid": "1", "ntacode": "BX01"}, 100_000
    )
    neighborhoods = demographics.neighborhood_demographics(
        demographics.clean_census(census), demographics.clean_crosswalk(crosswalk)
    )
    assert values(neighborhoods, "tract_count", "total_population") == [(1, 2e10)]


@pytest.mark.parametrize("size", [0, 5000])
def test_ranking_without_limit_avoids_global_row_number_window(spark, setting, size):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(size).selectExpr("id", "nullif(id % 3, 0) AS serial")
    result = rank_rows(df, ["serial", desc("id")])
    assert not re.search(
        r"Window \[[^\n]*row_number", get_executed_plan(result).toString()
    )
    expected_ids = sorted(range(size), key=lambda n: (n % 3, -n))
    assert [(row.rank, row.id) for row in result.collect()] == list(
        enumerate(expected_ids, start=1)
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = make_duplicate_rows_df(
        spark, "raw_requests", request("", "2025-01-01"), 40_000
    )
    warehouse.replace(tables.RAW_REQUESTS, df.withColumn("unique_key", uuid()))
    assert len(list_data_files(warehouse, tables.RAW_REQUESTS)["2025-01-01"]) > 1


@pytest.mark.parametrize(("note", "is_split"), [('"a,""b"', True), ('"a\nb"', False)])
def test_csv_file_is_split_unless_records_are_multiline(
    spark, tmp_path, setting, note, is_split
):
    setting("spark.sql.files.maxPartitionBytes", "16k")
    (tmp_path / "lots.csv").write_text(
        "lot,note\n" + "".join(f"{n},{note}\n" for n in range(5000))
    )
    lots = read_csv_folder(spark, str(tmp_path)).withColumn(
        "task", spark_partition_id()
    )
    assert values(lots, "lot") == sorted(map(str, range(5000)))
    assert (len(set(values(lots, "task"))) > 1) == is_split


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_folder, setting):
    trend_plan = get_executed_plan(
        all_queries()["request_type_trend"](spark, small_folder)
    ).toString()
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(created_date", trend_plan
    )
    types_plan = get_executed_plan(
        Dataset(spark, small_folder).requests("complaint_type")
    ).toString()
    assert re.search(r"ReadSchema: struct<[^>]*,complaint_type:string>", types_plan)


def test_dashboard_prunes_partitions_outside_date_window(spark, warehouse):
    raw_df = make_df(
        spark,
        "raw_incidents",
        [report("old", "2024-01-01"), report("new", "2025-01-01")],
    )
    warehouse.replace(tables.INCIDENT_FACT, incident_fact(raw_df))
    _, incidents = read_published_incidents(warehouse, today=date(2025, 4, 4))
    (path,) = incidents.inputFiles()
    assert "complaint_date=2025-01-01" in path


def test_pages_are_parsed_once_without_shuffle(spark, small_folder):
    plan = get_executed_plan(
        decode_request_pages(read_table(spark, small_folder, "request_pages"))
    )
    assert plan.toString().count("from_json") == 1
    assert "Exchange" not in plan.toString()


def test_scoring_does_not_shuffle_scenarios(spark, small_folder, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    area_sql = "'MANHATTAN' AS borough, 23L AS hour, 1D AS pressure, 0L AS recent_14d_incidents"
    scenarios_df = read_table(spark, small_folder, "risk_scenarios")
    assert (
        count_shuffled_rows(
            scenarios.compute_scores(scenarios_df, spark.sql(f"SELECT {area_sql}"))
        )
        <= 1
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_join_side_is_broadcast_only_within_size_threshold(
    spark, setting, monkeypatch, limit, join
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", limit)
    keys = spark.range(100).select(col("id").cast("string").alias("key"))
    assert (
        join
        in get_executed_plan(
            lookups.KeySet(keys, "key").rows_of(keys, "key")
        ).toString()
    )
    assert (
        join
        in get_executed_plan(
            keys.join(lookups.broadcast_if_small(keys), "key")
        ).toString()
    )
