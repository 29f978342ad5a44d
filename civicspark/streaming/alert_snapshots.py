"""Maintain each day's latest transit alert snapshot from a stream of polled documents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import StreamingQuery

from civicspark.days import distinct_days
from civicspark.schemas import LONG, RAW_ALERTS, TEXT, columns
from civicspark.session import materialize
from civicspark.sources.alert_feeds import decode_alert_feeds
from civicspark.sources.inputs import repartition_documents
from civicspark.sources.outcomes import ERROR_OUTCOMES, OUTCOME, RECORD
from civicspark.streaming import batches
from civicspark.warehouse import Table, Warehouse, tables
from civicspark.warehouse.upsert import recover_pending_upsert, overwrite_partitions

log = logging.getLogger(__name__)

TABLE = tables.ALERT_SNAPSHOTS

# The entries of each day's latest snapshot. Unlike the output table, this includes empty documents.
LATEST_SNAPSHOTS = Table(
    batches.state_layer(TABLE),
    "winners",
    columns(RAW_ALERTS, feed_id=LONG, **{OUTCOME: TEXT}),
    day=TABLE.day,
    day_of="snapshot_ts",
)


def follow_alerts(
    warehouse: Warehouse, feeds: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``alert_snapshots`` from alert documents arriving in any order."""
    return batches.start(warehouse, TABLE, feeds, process_batch, every)


def process_batch(warehouse: Warehouse, feeds: DataFrame, batch_id: int) -> None:
    """Merge the batch with stored state and publish the latest snapshot for each affected day.

    A late-arriving older snapshot can't repopulate a day that a newer one left empty. Unreadable
    or invalid documents are logged and skipped, and redelivered documents are deduplicated.
    """
    warehouse.create(LATEST_SNAPSHOTS)
    recover_pending_upsert(warehouse, LATEST_SNAPSHOTS)
    entries = materialize(
        LATEST_SNAPSHOTS.shape(decode_alert_feeds(repartition_documents(feeds)))
    )
    is_error = col(OUTCOME).isin(*ERROR_OUTCOMES)
    if error_count := entries.filter(is_error).count():
        log.warning(
            "%s: ignored %d faulty documents of batch %d",
            TABLE.name,
            error_count,
            batch_id,
        )
    valid_entries = entries.filter(~is_error)
    if not (days := distinct_days(valid_entries, TABLE.day) - {None}):
        return

    existing = warehouse.scan(LATEST_SNAPSHOTS, days)
    join_keys = ["snapshot_ts", "feed_id"]
    candidates = valid_entries.unionByName(
        existing.join(
            valid_entries.select(*join_keys).distinct(), join_keys, "left_anti"
        )
    )
    latest_timestamps = candidates.groupBy(TABLE.day).agg(
        F.max("snapshot_ts").alias("snapshot_ts")
    )
    latest_entries = candidates.join(
        broadcast(latest_timestamps), latest_timestamps.columns, "left_semi"
    )
    overwrite_partitions(warehouse, LATEST_SNAPSHOTS, latest_entries, days)

    records = warehouse.scan(LATEST_SNAPSHOTS, days).filter(col(OUTCOME) == RECORD)
    warehouse.replace_days(
        TABLE, records, emptied=days - distinct_days(records, TABLE.day)
    )
    log.info("%s: batch %d touched %d days", TABLE.name, batch_id, len(days))
