"""Helpers for building small DataFrames and comparing results regardless of row order."""

import itertools
import json
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from civicspark import schemas
from civicspark.days import distinct_days
from civicspark.operators.relational import create_literal_frame
from civicspark.queries import sql
from civicspark.warehouse import Warehouse

# These queries depend on a fitted model and are covered by test_models.py.
ML_QUERIES = (
    "train_risk_model",
    "risk_holdout_metrics",
    "predict_latest_risk",
    "risk_feature_importance",
    "score_scenarios",
    "train_resolution_model",
    "score_resolution",
    "resolution_rolling_holdout",
    "fastest_predicted_resolutions",
    "resolution_errors_by_type",
    "scenario_verdicts",
)

# A synthetic truncated response body.
TRUNCATED_JSON = '[{"unique_key": "1", "crea'

parse_ts = datetime.fromisoformat
_ids = itertools.count()


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts and a schema or input table name. Omitted columns are null."""
    resolved_schema = schemas.INPUTS[schema] if isinstance(schema, str) else schema
    return create_literal_frame(spark, rows, resolved_schema)


def request(key, created, **other):
    """Build a raw service request."""
    defaults = {"complaint_type": "Noise", "borough": "BRONX", "status": "Closed"}
    return (
        {"unique_key": key, "created_date": created and parse_ts(str(created))}
        | defaults
        | other
    )


def report(number, day, **other):
    """Build a raw police report that passes the fact table's filters unless overridden."""
    defaults = {
        "source_dataset": "ytd",
        "cmplnt_fr_tm": "12:00:00",
        "boro_nm": "BRONX",
        "latitude": 40.8,
        "longitude": -73.9,
    }
    return (
        {"cmplnt_num": number, "cmplnt_fr_dt": day and parse_ts(str(day))}
        | defaults
        | other
    )


def make_alert(alert_id, poll_ts, routes, **other):
    """Build a raw transit alert."""
    fields = {
        "alert_id": alert_id,
        "snapshot_ts": parse_ts(str(poll_ts)),
        "route_ids": routes,
    }
    return fields | {"mode": "subway", "informed_entity_count": 1} | other


def make_page(fetch_ts, start, end, rows, **other):
    """Build a fetched page for the window [start, end). A string ``rows`` is used as the body."""
    body = (
        rows if isinstance(rows, str) else json.dumps(rows, default=datetime.isoformat)
    )
    window = {
        "window_start": parse_ts(start).date(),
        "window_end": parse_ts(end).date(),
    }
    return (
        {"page_id": next(_ids), "fetched_at": parse_ts(fetch_ts), "body": body}
        | window
        | other
    )


def make_alert_poll(poll_ts, alert_ids, mode="subway"):
    """Build an alert feed snapshot. A string ``alert_ids`` is used as the body."""
    feed_json = json.dumps({"entity": [{"id": alert_id} for alert_id in alert_ids]})
    body = alert_ids if isinstance(alert_ids, str) else feed_json
    return {
        "feed_id": next(_ids),
        "snapshot_ts": parse_ts(poll_ts),
        "mode": mode,
        "body": body,
    }


def records(result):
    """Convert a DataFrame or Arrow table to dicts, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return [
        {
            k: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in rows
    ]


def get_single_row(result):
    """Return the result's only row, failing unless there is exactly one."""
    (row,) = records(result)
    return row


def values(result, *columns):
    """Return the given columns as sorted tuples, or as sorted values for a single column."""
    rows = sorted(
        (tuple(row[name] for name in columns) for row in records(result)), key=_sort_key
    )
    return rows if len(columns) > 1 else [row[0] for row in rows]


def assert_same_rows(actual, expected):
    actual = records(actual)
    expected = records(expected)
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []

    def key(row):
        return _sort_key([row[name] for name in columns])

    for actual_row, expected_row in zip(
        sorted(actual, key=key), sorted(expected, key=key)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                k: _approx_if_float(v) for k, v in expected_row.items()
            }


@cache
def by_sql(folder, name):
    """Run the named reference SQL query in DuckDB against a data directory."""
    with duckdb.connect() as connection:
        for table in schemas.INPUTS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql.statement(name)))


def list_data_files(warehouse, table):
    """List a table's Parquet file names by partition. Rewriting a partition changes the names."""
    return {
        folder.name.split("=")[1]: sorted(
            path.name for path in folder.glob("*.parquet")
        )
        for folder in Path(warehouse.path(table)).glob("*=*")
    }


def get_rewritten_days(warehouse, table, files_before):
    """Return the date partitions whose files differ from an earlier ``list_data_files`` result."""
    files_after = list_data_files(warehouse, table)
    return sorted(
        day for day in files_after if files_after[day] != files_before.get(day)
    )


@contextmanager
def stopping_while_replacing_days():
    """Simulate a failure mid-overwrite, after old rows are deleted but before new ones are written."""
    original_replace_days = Warehouse.replace_days

    def delete_then_fail(warehouse, table, df, emptied=()):
        days = distinct_days(table.shape(df), table.day)
        original_replace_days(warehouse, table, df.limit(0), emptied=days)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by"
    ):
        patch.setattr(Warehouse, "replace_days", delete_then_fail)
        yield


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_key(row):
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
