"""Tests for appending Parquet exports. All files are synthetic; some are deliberately corrupt."""

import io
import math
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from civicspark import cli
from civicspark.folders import Folders
from civicspark.plans.imports import append_exports
from civicspark.sources.parquet_exports import read_export_files
from civicspark.warehouse import Table, tables
from tests.helpers import parse_ts, list_data_files, make_df, request, values

RAW = tables.RAW_REQUESTS


def parquet(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


@pytest.fixture
def exports(spark, tmp_path):
    """Return a function that adds files to the export directory and reads every file in it."""
    export_dir = tmp_path / "exports"
    export_dir.mkdir()

    def write_and_read_exports(**files):
        for name, content in files.items():
            (export_dir / name).write_bytes(content)
        return read_export_files(spark, [str(export_dir)])

    return write_and_read_exports


def test_appends_exports_with_mismatched_schemas(warehouse, exports):
    tz_timestamps = pa.array(
        [1_735_797_600_001], pa.timestamp("ms", "America/New_York")
    )
    export_files = exports(
        text=parquet(
            unique_key=["01"], created_date=["2025-01-01T05:00:00"], latitude=["x"]
        ),
        typed=parquet(
            LATITUDE=[Decimal("40.1")], Unique_Key=[2], created_date=tz_timestamps
        ),
        dated=parquet(
            unique_key=["3"], created_date=[date(2025, 1, 3)], surplus=[[True]]
        ),
        narrow=parquet(
            latitude=pa.array([40.1], pa.float32()), borough=[{"nested": 1}]
        ),
        foreign=parquet(surplus=[1]),
    )
    assert append_exports(warehouse, RAW, export_files).row_count == 5
    assert values(
        warehouse.read(RAW), "unique_key", "created_date", "latitude", "borough"
    ) == [
        (None, None, None, None),
        (None, None, 40.099998474121094, None),
        ("01", parse_ts("2025-01-01 05:00"), None, None),
        ("2", parse_ts("2025-01-02 06:00:00.001"), 40.1, None),
        ("3", parse_ts("2025-01-03"), None, None),
    ]


def test_integer_cast_truncates_toward_zero_and_nulls_invalid_values(
    warehouse, exports
):
    export_files = exports(
        doubles=parquet(council_district=[7.9, -7.9, math.nan, math.inf, 1e19, None]),
        decimals=parquet(council_district=[Decimal("-2.5"), Decimal("1e30")]),
        texts=parquet(council_district=["+4", "4.0"]),
    )
    append_exports(warehouse, RAW, export_files)
    assert values(warehouse.read(RAW), "council_district") == [None] * 6 + [
        -7,
        -2,
        4,
        7,
    ]


def test_rejects_corrupt_exports_and_accepts_empty_exports(warehouse, exports):
    valid = parquet(unique_key=[str(number) for number in range(50)])
    corrupt = valid[:4] + b"\xff" * 60 + valid[64:]
    empty = parquet(unique_key=pa.array([], pa.string()))
    export_files = exports(
        a=valid, b=valid, cut=valid[:-9], garbled=corrupt, c=empty, d=parquet()
    )
    report = append_exports(warehouse, RAW, export_files)
    rejected_files = [
        path.rpartition("/")[2] for path in values(report.refused, "export")
    ]
    assert rejected_files == ["cut", "garbled"]
    assert report.row_count == warehouse.read(RAW).count() == 100


def test_interrupted_append_recovers_without_loss_or_duplicates(
    spark, warehouse, exports, monkeypatch
):
    warehouse.replace(
        RAW, make_df(spark, "raw_requests", [request("stored", "2025-01-01")])
    )
    (existing_file,) = list_data_files(warehouse, RAW)["2025-01-01"]
    first_export = exports(
        first=parquet(
            unique_key=["a", "b"], created_date=[parse_ts("2025-01-01"), None]
        )
    )
    original_hand_over = Folders.hand_over

    def fail_after_first_file(*args):
        original_hand_over(*args)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Folders, "hand_over", fail_after_first_file)
        append_exports(warehouse, RAW, first_export)
    all_exports = exports(second=parquet(unique_key=["c"]))
    assert [
        append_exports(warehouse, RAW, all_exports).row_count for _ in range(2)
    ] == [1, 0]
    assert values(warehouse.read(RAW), "unique_key") == ["a", "b", "c", "stored"]
    assert existing_file in list_data_files(warehouse, RAW)["2025-01-01"]


def test_missing_schema_is_inferred_once_and_reused(warehouse, exports, tmp_path):
    command = [
        "append",
        warehouse.root,
        "permits",
        str(tmp_path / "exports"),
        "--day-of",
        "issued",
    ]
    exports(
        one=parquet(ID=[1], issued=[date(2025, 1, 1)], fee=[5], zone=[1], parts=[[1]]),
        two=parquet(
            id=[2],
            issued=[parse_ts("2025-01-02 06:00")],
            fee=[2.5],
            zone=["R"],
            paid=[True],
        ),
        cut=b"PAR1",
    )
    assert cli.main([*command, "--cluster", "no_such_column"]) == 1
    assert cli.main([*command, "--cluster", "zone"]) == 0
    exports(three=parquet(id=["3"], later=[1]))
    assert cli.main(command) == 0
    permits_df = warehouse.read(Table("raw", "permits"))
    assert values(permits_df, *permits_df.columns) == [
        (1, parse_ts("2025-01-01"), 5.0, "1", None, date(2025, 1, 1)),
        (2, parse_ts("2025-01-02 06:00"), 2.5, "R", True, date(2025, 1, 2)),
        (3, None, None, None, None, None),
    ]
