"""Count incoming service requests in five-minute tumbling windows by creation time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count_distinct,
    explode,
    lit,
    sort_array,
    to_date,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from civicspark.days import distinct_days
from civicspark.operators.lookups import broadcast_if_small
from civicspark.schemas import LONG, TEXT, TIMESTAMP, columns
from civicspark.session import materialize
from civicspark.streaming import batches
from civicspark.warehouse import Table, Warehouse, tables
from civicspark.warehouse.upsert import recover_pending_upsert, overwrite_partitions

TABLE = tables.REQUEST_WINDOWS
WINDOW_DURATION = "5 minutes"

# Store the keys because distinct counts aren't additive across batches.
KEY_LOG = Table(
    batches.state_layer(TABLE),
    "keys",
    columns(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        key=TEXT,
        copies=LONG,
        batch_id=LONG,
    ),
    day="batch_id",
    cluster=("window_start",),
)


def follow_requests(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``request_windows`` from raw requests arriving in any order."""
    # Projections inside foreachBatch aren't pushed down to the scan, so prune columns here.
    keys = requests.select("unique_key", "created_date")
    return batches.start(warehouse, TABLE, keys, process_batch, every)


def process_batch(warehouse: Warehouse, requests: DataFrame, batch_id: int) -> None:
    """Write the batch's counts per window and key to the key log, and recompute affected windows.

    Each published window lists its contributing batches, so only those log partitions are read.
    """
    recover_pending_upsert(warehouse, TABLE)
    key_counts = requests.groupBy(
        window("created_date", WINDOW_DURATION), "unique_key"
    ).count()
    log_entries = key_counts.select(
        "window.*", "unique_key", "count", lit(batch_id).cast("long")
    )
    warehouse.replace_days(KEY_LOG, log_entries.toDF(*KEY_LOG.schema.names))

    windows = materialize(
        warehouse.scan(KEY_LOG, [batch_id]).select("window_start").distinct()
    )
    if not (days := distinct_days(windows, to_date("window_start"))):
        return
    affected_windows = broadcast_if_small(windows)
    published = warehouse.scan(TABLE, days)
    prior_batch_ids = published.join(
        affected_windows, "window_start", "left_semi"
    ).select(explode("batch_ids"))
    window_counts = (
        warehouse.scan(
            KEY_LOG,
            {batch_id, *(row[0] for row in prior_batch_ids.distinct().collect())},
        )
        .join(affected_windows, "window_start", "left_semi")
        .groupBy("window_start", "window_end")
        .agg(
            F.sum("copies").alias("row_count"),
            count_distinct("key").alias("request_count"),
            sort_array(collect_set("batch_id")).alias("batch_ids"),
        )
    )
    unchanged_windows = published.join(affected_windows, "window_start", "left_anti")
    overwrite_partitions(
        warehouse,
        TABLE,
        unchanged_windows.unionByName(TABLE.shape(window_counts)),
        days,
    )
