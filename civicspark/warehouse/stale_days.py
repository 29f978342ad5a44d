"""Track which raw day partitions have changed since a cleaned table was last refreshed.

The list is stored in the cleaned table's metadata, so a full rebuild of the table also resets it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from civicspark import schemas
from civicspark.days import distinct_days
from civicspark.warehouse import tables
from civicspark.warehouse.store import Warehouse
from civicspark.warehouse.tables import Table

# The tables derived from each day-partitioned raw table.
_DOWNSTREAM_TABLES = {
    tables.RAW_REQUESTS.name: (tables.REQUEST_FACT, tables.STREET_SIGNALS),
    tables.RAW_INCIDENTS.name: (tables.INCIDENT_FACT,),
    tables.RAW_ALERTS.name: (tables.CLEAN_ALERTS,),
}

_STALE_DAYS = Table("stale", "days", schemas.DAYS)


def mark_stale(warehouse: Warehouse, raw_table: Table, df: DataFrame) -> None:
    """Mark the days in ``df`` as stale in downstream tables. Call before modifying the raw partitions."""
    for table in _DOWNSTREAM_TABLES.get(raw_table.name, ()):
        if warehouse.has(table):
            warehouse.notes(table).append(
                _STALE_DAYS, df.select(raw_table.day).distinct().toDF("day")
            )


def get_stale_days(warehouse: Warehouse, table: Table) -> set[date | None]:
    """Return the days whose raw changes haven't been applied to a cleaned table."""
    if not (warehouse.has(table) and warehouse.notes(table).has(_STALE_DAYS)):
        return set()
    return distinct_days(warehouse.notes(table).read(_STALE_DAYS), "day")


def mark_current(warehouse: Warehouse, table: Table) -> None:
    """Mark a cleaned table as up to date by clearing its stale days."""
    warehouse.notes(table).clear(_STALE_DAYS)
