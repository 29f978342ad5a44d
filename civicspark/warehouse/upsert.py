"""Upsert rows into a date-partitioned table by rewriting only the affected partitions.

A rewritten partition is derived from its own existing files, and Parquet has no transactions across
partitions. The new rows are therefore staged in the table's metadata store (``Warehouse.notes``)
before any partition is overwritten. After a failure, ``recover_pending_upsert`` replays them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicspark import schemas
from civicspark.days import days_to_df, distinct_days
from civicspark.operators.lookups import KeySet
from civicspark.warehouse.store import Warehouse
from civicspark.warehouse.tables import Table

_STAGED_DAYS = Table("upsert", "days", schemas.DAYS)


def read_rows_by_key(warehouse: Warehouse, table: Table, keys: KeySet) -> DataFrame:
    """Return the rows matching the given keys, across all partitions.

    A scan of just the key column finds the matching partitions, and only those are read in full.
    """
    days = distinct_days(keys.rows_of(warehouse.scan(table), table.key), table.day)
    return keys.rows_of(warehouse.scan(table, days), table.key)


def upsert(
    warehouse: Warehouse, table: Table, outgoing: DataFrame, incoming: DataFrame
) -> int:
    """Delete ``outgoing``, insert ``incoming``, and return the number of partitions rewritten.

    ``outgoing`` needs only the key and partition columns of each stored row. Both DataFrames are
    evaluated more than once and must not depend on the target table, so materialize them first.
    """
    incoming = table.shape(incoming)
    days = distinct_days(
        outgoing.select(table.day).union(incoming.select(table.day)), table.day
    )
    if not days:
        return 0
    unchanged_df = KeySet(outgoing, table.key).rows_not_of(
        warehouse.scan(table, days), table.key
    )
    overwrite_partitions(warehouse, table, unchanged_df.unionByName(incoming), days)
    return len(days)


def overwrite_partitions(
    warehouse: Warehouse, table: Table, df: DataFrame, days: set
) -> None:
    """Overwrite the given date partitions with ``df``, which may derive from the table itself."""
    metadata_store = warehouse.notes(table)
    metadata_store.replace(_get_staging_table(table), df)
    # Write the partition list last: it is the commit marker for the staged rows.
    metadata_store.replace(_STAGED_DAYS, days_to_df(warehouse.spark, days))
    _overwrite_from_staging(warehouse, table, days)


def recover_pending_upsert(warehouse: Warehouse, table: Table) -> None:
    """Complete an interrupted partition overwrite. Call this before computing the next upsert."""
    metadata_store = warehouse.notes(table)
    if metadata_store.has(_STAGED_DAYS) and (
        days := distinct_days(metadata_store.read(_STAGED_DAYS), "day")
    ):
        _overwrite_from_staging(warehouse, table, days)


def _overwrite_from_staging(warehouse: Warehouse, table: Table, days: set) -> None:
    metadata_store = warehouse.notes(table)
    staged_df = metadata_store.read(_get_staging_table(table))
    warehouse.replace_days(
        table, staged_df, emptied=days - distinct_days(staged_df, table.day)
    )
    metadata_store.clear(_STAGED_DAYS)


def _get_staging_table(table: Table) -> Table:
    return Table("upsert", "rows", table.stored_schema)
