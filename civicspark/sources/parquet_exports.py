"""Decode Parquet exports whose schemas differ from file to file.

Spark's Parquet source needs one schema for all files, and a single corrupt file fails the job.
Here each export is a row with an ``export`` name and a ``body``, which one task reads with Arrow.
The readers are nested functions so that they are pickled by value when sent to executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, xxhash64
from pyspark.sql.types import StructField, StructType

from civicspark.functions.casts import cast_from_string
from civicspark.schemas import BOOLEAN, DATE, DOUBLE, LONG, TEXT, TIMESTAMP, columns
from civicspark.sources.outcomes import EMPTY, OUTCOME, RECORD, UNREADABLE

MAX_COLUMNS = 20_000

# An export is identified by its name and content hash.
EXPORT_KEY_SCHEMA = columns(export=TEXT, export_hash=LONG)

# Arrow type categories that each Spark type accepts, from narrowest to widest. Strings accept all.
_COMPATIBLE_TYPES = {
    BOOLEAN: {"boolean"},
    LONG: {"integer"},
    DOUBLE: {"integer", "floating", "decimal"},
    DATE: {"date"},
    TIMESTAMP: {"date", "timestamp"},
}
_ROWS_PER_BATCH = 10_000


def read_export_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files or directories into one export row per file. Each file is limited to 2 GB."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.select(col("path").alias("export"), col("content").alias("body"))


def decode_exports(exports: DataFrame, schema: StructType) -> DataFrame:
    """Decode exports into one entry per record, with ``EXPORT_KEY_SCHEMA`` and ``schema`` columns.

    Column names match case-insensitively. Missing columns and values that can't be cast become
    null, and fractions are truncated for integer columns. A corrupt export yields no records.
    """
    target_fields = [(field.name.lower(), field.dataType) for field in schema]
    field_aliases = [f"field_{index}" for index in range(len(schema))]

    def cast_to_string(
        values: pa.ChunkedArray, target_type: object
    ) -> pa.ChunkedArray | pa.Array:
        source_type = values.type
        if (
            pa.types.is_timestamp(source_type)
            or pa.types.is_date(source_type)
            and target_type == TIMESTAMP
        ):
            naive_timestamps = values.cast(
                pa.timestamp(getattr(source_type, "unit", "s"))
            )
            return pc.replace_substring(naive_timestamps.cast(pa.string()), " ", "T")
        if pa.types.is_floating(source_type) and target_type != TEXT:
            values = values.cast(pa.float64())
            if target_type == LONG:
                in_range_values = pc.if_else(
                    pc.less(pc.abs(values), 2.0**63), values, None
                )
                values = in_range_values.cast(pa.int64(), safe=False)
        elif pa.types.is_decimal(source_type) and target_type == LONG:
            values = values.cast(pa.decimal256(76, 0), safe=False)
        try:
            return values.cast(pa.string())
        except pa.ArrowException:
            return pa.nulls(len(values), pa.string())

    def read_export(body: bytes | None) -> tuple[str, list]:
        try:
            file = pq.ParquetFile(pa.BufferReader(body or b""))
            source_names = {
                name.lower(): name for name in reversed(file.schema_arrow.names)
            }
            selected_columns = [
                source_names[name] for name, _ in target_fields if name in source_names
            ]
            table = file.read(selected_columns, use_threads=False)
        except (pa.ArrowException, OSError, UnicodeError):
            return UNREADABLE, [pa.nulls(1, pa.string())] * len(target_fields)
        row_count = file.metadata.num_rows
        columns_by_name = dict(zip(table.column_names, table.columns))
        nulls = pa.nulls(row_count or 1, pa.string())
        return RECORD if row_count else EMPTY, [
            (
                cast_to_string(columns_by_name[source_names[name]], data_type)
                if row_count and name in source_names
                else nulls
            )
            for name, data_type in target_fields
        ]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *export_key, body in zip(*batch.columns):
                outcome, string_columns = read_export(body.as_py())
                metadata_columns = [
                    pa.repeat(value, len(string_columns[0]))
                    for value in (*export_key, outcome)
                ]
                yield from pa.table(
                    [*metadata_columns, *string_columns], batch_schema.names
                ).to_batches(_ROWS_PER_BATCH)

    batch_schema = columns(
        EXPORT_KEY_SCHEMA, **dict.fromkeys([OUTCOME, *field_aliases], TEXT)
    )
    hashed = exports.select(col("export").cast("string"), xxhash64("body"), "body")
    typed_columns = [
        cast_from_string(col(alias), f.dataType).alias(f.name)
        for alias, f in zip(field_aliases, schema)
    ]
    return hashed.mapInArrow(decode_batches, batch_schema).select(
        *EXPORT_KEY_SCHEMA.names, OUTCOME, *typed_columns
    )


def detect_schema(exports: DataFrame) -> StructType:
    """Infer a merged schema from readable exports' flat columns, lowercasing names and widening types."""
    known_categories = sorted(set().union(*_COMPATIBLE_TYPES.values()))

    def list_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for body in (body for batch in batches for body in batch["body"]):
            try:
                fields = pq.read_schema(pa.BufferReader(body.as_py() or b""))
            except (pa.ArrowException, OSError, UnicodeError):
                continue
            for position, field in enumerate(fields):
                if not (pa.types.is_nested(field.type) or pa.types.is_null(field.type)):
                    categories = (
                        name
                        for name in known_categories
                        if getattr(pa.types, f"is_{name}")(field.type)
                    )
                    row = {
                        "name": field.name.lower(),
                        "place": position,
                        "kind": next(categories, "text"),
                    }
                    yield pa.RecordBatch.from_pylist([row])

    detected_columns = (
        exports.select("body")
        .mapInArrow(list_columns, "name string, place bigint, kind string")
        .groupBy("name")
        .agg(F.min("place").alias("place"), collect_set("kind").alias("kinds"))
        .orderBy("place", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(detected_columns) > MAX_COLUMNS:
        raise ValueError(
            f"the exports have over {MAX_COLUMNS} column names between them"
        )
    return StructType(
        [
            StructField(
                name,
                next(
                    (
                        t
                        for t in _COMPATIBLE_TYPES
                        if _COMPATIBLE_TYPES[t].issuperset(categories)
                    ),
                    TEXT,
                ),
            )
            for name, _, categories in detected_columns
        ]
    )
