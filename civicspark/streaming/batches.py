"""Start the ``foreachBatch`` streaming query that maintains a table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civicspark.warehouse import Table, Warehouse


def start(
    warehouse: Warehouse,
    table: Table,
    stream: DataFrame,
    process_batch: Callable[[Warehouse, DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with the warehouse, each micro-batch and its ID.

    ``every`` is the trigger interval. Without it, the query processes the available data and stops.
    """
    warehouse.create(table)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(partial(process_batch, warehouse))
        .option(
            "checkpointLocation", f"{warehouse.root}/{state_layer(table)}/checkpoint"
        )
        .trigger(**trigger)
        .start()
    )


def state_layer(table: Table) -> str:
    """Return the layer for a table's streaming checkpoint and state, which must be kept together."""
    return f"streams/{table.name}"
