"""Import Parquet exports into the raw tables to bootstrap a warehouse or backfill its history."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from civicspark.functions.numbers import total
from civicspark.operators.lookups import broadcast_if_small
from civicspark.operators.relational import count_by
from civicspark.schemas import LONG, columns
from civicspark.session import materialize, run_concurrently
from civicspark.sources.inputs import read_table
from civicspark.sources.parquet_exports import (
    EXPORT_KEY_SCHEMA,
    decode_exports,
    detect_schema,
)
from civicspark.warehouse import Table, Warehouse, tables
from civicspark.warehouse.landing import write_to_landing
from civicspark.warehouse.stale_days import mark_stale

_IMPORT_LOG = Table("append", "receipts", columns(EXPORT_KEY_SCHEMA, row_count=LONG))

# Empty table that stores the schema inferred when the target table was created.
_DETECTED_SCHEMA_TABLE = Table("append", "detected")


@dataclass(frozen=True)
class AppendReport:
    """The table with its resolved schema, the appended row count and the unreadable exports."""

    table: Table
    row_count: int
    refused: DataFrame


def import_raw_tables(
    warehouse: Warehouse, data_dir: str, raw_tables: Iterable[Table] = tables.RAW
) -> None:
    """Overwrite each raw table with the export of the same name in ``data_dir``."""

    def overwrite_table(table: Table) -> None:
        df = read_table(warehouse.spark, data_dir, table.name)
        if warehouse.has(table):
            mark_stale(warehouse, table, warehouse.scan(table))
        mark_stale(warehouse, table, table.shape(df))
        warehouse.replace(table, df)

    run_concurrently(
        warehouse.spark, *[partial(overwrite_table, table) for table in raw_tables]
    )


def append_exports(
    warehouse: Warehouse, table: Table, exports: DataFrame
) -> AppendReport:
    """Append exports to a table, tolerating schema drift in their columns and types.

    A table without a declared schema uses its stored schema, or else one inferred from the exports.
    Existing files are not modified. Each export is recorded in an import log, so a rerun appends
    only exports with a new name or new content.
    """
    if table.schema is None:
        table = replace(table, schema=_resolve_schema(warehouse, table, exports))
    warehouse.create(table)
    _commit_staged(warehouse, table)
    landing = write_to_landing(
        warehouse, f"exports/{table.name}", decode_exports(exports, table.schema), {}
    )

    metadata = warehouse.notes(table)
    log_entries = count_by(landing.records, EXPORT_KEY_SCHEMA.names, "row_count")
    if metadata.has(_IMPORT_LOG):
        log_entries = log_entries.join(
            metadata.read(_IMPORT_LOG), EXPORT_KEY_SCHEMA.names, "left_anti"
        )
    log_entries = materialize(log_entries)
    new_records = landing.records.join(
        broadcast_if_small(log_entries), EXPORT_KEY_SCHEMA.names, "left_semi"
    )
    mark_stale(warehouse, table, table.shape(new_records))
    metadata.replace(table, new_records)
    # Stage the log entries after the data: they act as the commit marker for the staged files.
    metadata.notes(table).replace(_IMPORT_LOG, log_entries)
    _commit_staged(warehouse, table)
    row_count = log_entries.select(total("row_count")).first()[0]
    return AppendReport(table, row_count, landing.faults.select("export"))


def _commit_staged(warehouse: Warehouse, table: Table) -> None:
    """Move any remaining staged files into the table, then commit their import log entries."""
    metadata = warehouse.notes(table)
    if metadata.has(table) and metadata.notes(table).has(_IMPORT_LOG):
        warehouse.adopt(table, metadata.path(table))
        metadata.adopt(_IMPORT_LOG, metadata.notes(table).path(_IMPORT_LOG))


def _resolve_schema(
    warehouse: Warehouse, table: Table, exports: DataFrame
) -> StructType:
    if warehouse.has(table) and warehouse.notes(table).has(_DETECTED_SCHEMA_TABLE):
        return warehouse.notes(table).read(_DETECTED_SCHEMA_TABLE).schema
    schema = detect_schema(exports)
    if missing := {table.day_of or table.day, *table.cluster} - {None, *schema.names}:
        raise ValueError(f"no readable export has the columns {sorted(missing)}")
    warehouse.create(replace(table, schema=schema))
    warehouse.notes(table).clear(replace(_DETECTED_SCHEMA_TABLE, schema=schema))
    return schema
