"""Warehouse table definitions, storage layout and write operations."""

from civicspark.warehouse.store import MissingTableError, Warehouse
from civicspark.warehouse.tables import Table

__all__ = ["MissingTableError", "Table", "Warehouse"]
