"""Check every catalog query that has an exact result against a SQL or pure Python reference."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

import pytest

from civicspark import schemas
from civicspark.queries import sql
from civicspark.queries.catalog import all_queries
from tests import plain
from tests.datasets import create_dataset, read_rows
from tests.helpers import ML_QUERIES, assert_same_rows, by_sql, records, values


@pytest.fixture(scope="module")
def result_of(spark, rough_folder):
    """Yield a result lookup by query name. Queries run concurrently, as small jobs leave cores idle."""
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(lambda query=query: query(spark, rough_folder).toArrow())
        for name, query in sorted(all_queries().items())
        if name not in ML_QUERIES
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def loaded_folder(rough_folder, tmp_path_factory):
    """Create a dataset with the raw tables expected after all pending extracts are loaded."""
    alerts = read_rows(rough_folder, "raw_alerts")
    feeds = read_rows(rough_folder, "alert_feeds")
    return create_dataset(
        tmp_path_factory.mktemp("loaded"),
        raw_requests=records(by_sql(rough_folder, "load_request_days")),
        raw_incidents=records(by_sql(rough_folder, "load_incident_ranges")),
        raw_alerts=plain.apply_alert_snapshots(alerts, feeds),
        raw_census=read_rows(rough_folder, "raw_census"),
        raw_crosswalk=read_rows(rough_folder, "raw_crosswalk"),
    )


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(result_of, rough_folder, name):
    expected = by_sql(rough_folder, name)
    assert expected.num_rows
    assert result_of(name).column_names == expected.column_names
    assert_same_rows(result_of(name), expected)


@pytest.mark.parametrize(
    ("feed", "schema", "event_time"),
    [
        ("request_pages", schemas.RAW_REQUESTS, "created_date"),
        ("incident_pages", schemas.RAW_INCIDENTS, "cmplnt_fr_dt"),
    ],
)
def test_landed_pages_match_reference(
    result_of, rough_folder, feed, schema, event_time
):
    expected = plain.decode_page_rows(read_rows(rough_folder, feed), schema, event_time)
    assert_same_rows(result_of(f"land_{feed}"), expected)


def test_landed_alerts_match_reference(result_of, rough_folder):
    expected = plain.decode_alert_rows(read_rows(rough_folder, "alert_feeds"))
    assert_same_rows(result_of("land_alert_feeds"), expected)


def test_loaded_alerts_match_reference(result_of, loaded_folder):
    assert_same_rows(
        result_of("load_alert_snapshots"), read_rows(loaded_folder, "raw_alerts")
    )


def test_streamed_alerts_match_reference(result_of, rough_folder):
    expected = plain.get_latest_snapshots(read_rows(rough_folder, "alert_feeds"))
    assert_same_rows(result_of("stream_alert_snapshots"), expected)


def test_extract_statuses_match_reference(result_of, rough_folder):
    feeds = {
        "requests": "request_pages",
        "incidents": "incident_pages",
        "alerts": "alert_feeds",
    }
    row_counts, error_counts = Counter(), Counter()
    for feed, table in feeds.items():
        rows_per_page = Counter(result_of(f"land_{table}")[0].to_pylist())
        for page in read_rows(rough_folder, table):
            fetched_at = page.get("fetched_at") or page["snapshot_ts"]
            key = (
                feed,
                fetched_at,
                *map(page.get, ["source_dataset", "window_start", "window_end"]),
            )
            row_counts[key] += rows_per_page[page.get("page_id", page.get("feed_id"))]
            error_counts[key] += (
                plain.try_parse_json(page["body"], dict if feed == "alerts" else list)
                is None
            )
    statuses = {tuple(row.values()) for row in records(result_of("extract_verdicts"))}
    assert statuses == {
        (*key, row_counts[key], error_counts[key], error_counts[key] > 0)
        for key in row_counts
    }


def test_converted_buildings_match_reference(result_of, rough_folder):
    expected = plain.decode_building_rows(read_rows(rough_folder, "building_files"))
    assert_same_rows(result_of("convert_building_files"), expected)


def test_building_profiles_match_reference(result_of, rough_folder):
    requests_by_bbl = defaultdict(list)
    buildings_by_bbl = defaultdict(list)
    for row in records(by_sql(rough_folder, "request_fact")):
        requests_by_bbl[row["bbl"]].append(row)
    for row in plain.decode_building_rows(read_rows(rough_folder, "building_files")):
        buildings_by_bbl[str(row["bbl"])].append(row)

    def get_non_null_values(rows, column):
        return [row[column] for row in rows if row[column] is not None]

    def build_profile(bbl):
        rows = requests_by_bbl[bbl]
        buildings = buildings_by_bbl[bbl]
        types = sorted(get_non_null_values(rows, "complaint_type"))
        hours = get_non_null_values(rows, "resolution_hours")
        residential_units = max(
            get_non_null_values(buildings, "unitsres"), default=None
        )
        return {
            "bbl": bbl,
            "complaint_count": len(rows),
            "top_complaint_type": max(types, key=Counter(types).get, default=None),
            "avg_resolution_hours": fmean(hours) if hours else None,
            "has_attributes": bool(buildings),
            "unitsres": residential_units,
            "yearbuilt": max(get_non_null_values(buildings, "yearbuilt"), default=None),
            "complaints_per_unit": (
                len(rows) / residential_units if residential_units else None
            ),
        }

    expected = [build_profile(bbl) for bbl in requests_by_bbl if bbl is not None]
    assert_same_rows(result_of("building_request_profile"), expected)


def test_news_queries_match_reference(result_of, rough_folder):
    polls = read_rows(rough_folder, "news_feeds")
    primary, secondary = (
        [item for poll in polls for item in plain.parse_feed_items(poll, feed)]
        for feed in ("primary", "secondary")
    )
    assert_same_rows(result_of("news_items"), primary + secondary)
    columns = ("poll_id", "item_no", "title", "url", "borough")
    relevant = [
        {name: item[name] for name in columns}
        for item in plain.filter_relevant_items(secondary)
    ]
    assert_same_rows(result_of("relevant_headlines"), relevant)
    digest_rows = [row for poll in polls for row in plain.digest(poll)]
    assert_same_rows(result_of("headline_digest"), digest_rows)


def test_scenario_explanations_match_reference(result_of, rough_folder):
    explanations = result_of("explain_scenario_scores")
    expected = by_sql(rough_folder, "scenario_explanations")
    assert_same_rows(explanations.drop_columns("headline"), expected)
    boroughs = {
        r["scenario_id"]: r["borough"] for r in records(result_of("resolve_scenarios"))
    }
    assert all(
        boroughs[row["scenario_id"]] in row["headline"] for row in records(explanations)
    )


def test_area_bulletin_matches_reference(result_of, rough_folder):
    bulletin = result_of("area_bulletin")
    for query_name in ("area_index", "area_labels"):
        expected = by_sql(rough_folder, query_name)
        assert_same_rows(bulletin.select(expected.column_names), expected)
    assert all(
        row["stamp"] and row["advice"] and row["signal_phrase"]
        for row in records(bulletin)
    )


def test_merge_changes_match_diff_of_full_rebuilds(
    result_of, rough_folder, loaded_folder
):
    old, new = (
        {row["complaint_id"]: row for row in records(by_sql(folder, "incident_fact"))}
        for folder in (rough_folder, loaded_folder)
    )
    expected = [
        {
            "complaint_id": key,
            "change": (
                "insert" if key not in old else "delete" if key not in new else "update"
            ),
            "old_date": plain.get_nested(old, key, "complaint_date"),
            "new_date": plain.get_nested(new, key, "complaint_date"),
            "old_law_category": plain.get_nested(old, key, "law_category"),
            "new_law_category": plain.get_nested(new, key, "law_category"),
        }
        for key in old | new
        if old.get(key) != new.get(key)
    ]
    assert {row["change"] for row in expected} == {"insert", "update", "delete"}
    assert_same_rows(result_of("merge_incident_fact"), expected)


def test_daily_refresh_computes_area_index_from_loaded_tables(result_of, loaded_folder):
    result = result_of("daily_refresh")
    feature_counts = Counter(
        by_sql(loaded_folder, "risk_features")["borough"].to_pylist()
    )
    area_index = by_sql(loaded_folder, "area_index").select(result.column_names[:-2])
    expected = [
        row | {"feature_rows": count, "prediction_rows": 24 if count else 0}
        for row in records(area_index)
        for count in [feature_counts[row["borough"]]]
    ]
    assert_same_rows(result, expected)


def test_exports_are_appended_to_raw_requests(result_of, rough_folder):
    export_rows = plain.decode_export_rows(read_rows(rough_folder, "request_exports"))
    existing_rows = read_rows(rough_folder, "raw_requests")
    assert export_rows
    assert_same_rows(result_of("append_raw_exports"), existing_rows + export_rows)


def test_nightly_refresh_trains_and_scores_on_loaded_requests(result_of, loaded_folder):
    fact = records(by_sql(loaded_folder, "request_fact"))
    features = records(by_sql(loaded_folder, "resolution_features"))
    rows = records(result_of("nightly_request_refresh"))
    assert values(rows, "borough") == sorted(set(values(fact, "borough")))
    train_mean = fmean(
        row["resolution_hours"] for row in features if not row["is_eval"]
    )
    for row in rows:
        days = [
            r["complaint_created_date"] for r in fact if r["borough"] == row["borough"]
        ]
        assert (row["request_count"], row["latest_day"]) == (
            len(days),
            max(filter(None, days)),
        )
        borough_features = [r for r in features if r["borough"] == row["borough"]]
        errors = [
            abs(r["resolution_hours"] - train_mean)
            for r in borough_features
            if r["is_eval"]
        ]
        assert (row["scored_rows"], row["eval_rows"]) == (
            len(borough_features),
            len(errors),
        )
        assert row["fitted_rows"] == len(borough_features) - len(errors)
        assert row["baseline_mae"] == (pytest.approx(fmean(errors)) if errors else None)
    evaluated_boroughs = [row for row in rows if row["eval_rows"]]
    assert (
        sum(
            row["eval_rows"] * (0.7 * row["baseline_mae"] - row["mae"])
            for row in evaluated_boroughs
        )
        > 0
    )


def test_demographics_refresh_reports_old_and_new_neighborhood_values(
    result_of, rough_folder, tmp_path
):
    refreshed_folder = create_dataset(
        tmp_path,
        raw_census=records(by_sql(rough_folder, "load_census_vintage")),
        raw_crosswalk=records(by_sql(rough_folder, "load_tract_crosswalk")),
        raw_incidents=read_rows(rough_folder, "raw_incidents"),
    )
    snapshots = {
        version: {
            row["nta_code"]: row
            for row in records(by_sql(folder, "neighborhood_demographics"))
        }
        for version, folder in {"old": rough_folder, "new": refreshed_folder}.items()
    }
    populations = dict(
        values(by_sql(refreshed_folder, "risk_features"), "borough", "total_population")
    )
    result = result_of("refresh_demographics")

    def build_expected_row(nta_code):
        compared_columns = result.column_names[1:-2]
        row = {
            name: plain.get_nested(snapshots, name[:3], nta_code, name[4:])
            for name in compared_columns
        }
        borough = (row["new_borough"] or "").upper()
        return row | {
            "nta_code": nta_code,
            "feature_population": populations.get(borough),
            "prediction_rows": 24 if borough in populations else 0,
        }

    assert_same_rows(
        result, list(map(build_expected_row, snapshots["old"] | snapshots["new"]))
    )
