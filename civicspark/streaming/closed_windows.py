"""Publish each five-minute window of service requests once, after the watermark passes its end.

This is the low-cost option for live monitoring: the state store holds only open windows, so a
batch's cost depends only on its own rows. Two kinds of row are excluded and written to the audit
table ``uncounted_requests``: late rows whose window has closed, and future-dated rows, which would
advance the watermark and close windows prematurely. To count every row, use ``request_windows``.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    greatest,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from civicspark.functions.times import timestamp_literal
from civicspark.operators.relational import union_by_name
from civicspark.schemas import LONG, TIMESTAMP, columns
from civicspark.session import materialize, run_concurrently, set_default_configs
from civicspark.streaming import batches
from civicspark.streaming.request_windows import WINDOW_DURATION
from civicspark.warehouse import Table, Warehouse, tables

TABLE = tables.CLOSED_WINDOWS
LATENESS = "1 hour"

# How far a source's clock may run ahead of ours. Keep it well below the allowed lateness.
CLOCK_SKEW = timedelta(minutes=5)

# The maximum counted event time as of each of the last few batches, used to derive the watermark.
_PROGRESS = Table(
    batches.state_layer(TABLE), "progress", columns(batch_id=LONG, newest=TIMESTAMP)
)

# Use RocksDB because the open windows hold more keys than fit on the heap during a backlog.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def aggregate_closed_windows(
    requests: DataFrame, lateness: str = LATENESS
) -> DataFrame:
    """Count rows and distinct requests per window, using ``lateness`` as the watermark delay.

    Aggregating by key first gives the distinct count and spreads a skewed window across tasks.
    """
    key_counts = (
        requests.filter(col("created_date").isNotNull())
        .select("unique_key", "created_date")
        .withWatermark("created_date", lateness)
        .groupBy(window("created_date", WINDOW_DURATION), "unique_key")
        .agg(count("*").alias("copies"))
    )
    window_counts = key_counts.groupBy("window").agg(
        F.sum("copies").alias("row_count"), count("unique_key").alias("request_count")
    )
    return window_counts.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "row_count",
        "request_count",
    )


def start_closed_windows_stream(
    warehouse: Warehouse,
    requests: DataFrame,
    lateness: str = LATENESS,
    every: str | None = None,
    now: datetime | None = None,
) -> StreamingQuery:
    """Append to ``closed_request_windows`` from a stream of raw requests in rough event-time order.

    Rows are future-dated if they are over ``CLOCK_SKEW`` past ``now``, which defaults to the time
    of each batch.
    """
    set_default_configs(warehouse.spark, _ROCKSDB_STATE_CONFIG)
    current_time = timestamp_literal(now) if now else current_timestamp()
    is_future = (col("created_date") > current_time + CLOCK_SKEW).alias("is_future")
    events = requests.select("unique_key", "created_date", is_future)
    # Each micro-batch receives both the input events and the closed windows.
    windows_and_events = union_by_name(
        [aggregate_closed_windows(events.filter(~col("is_future")), lateness), events]
    )
    for table in (_PROGRESS, tables.UNCOUNTED_REQUESTS):
        warehouse.create(table)
    return batches.start(
        warehouse,
        TABLE,
        windows_and_events,
        partial(_write_batch, lateness=lateness),
        every,
    )


def _write_batch(
    warehouse: Warehouse, both: DataFrame, batch_id: int, lateness: str
) -> None:
    batch_df = materialize(both).withColumn("batch_id", lit(batch_id).cast("long"))
    progress = warehouse.read(_PROGRESS).filter(
        col("batch_id").isin(batch_id - 2, batch_id - 1)
    )

    def get_max_event_time(last_batch_id: int) -> Column:
        prior_progress = progress.filter(col("batch_id") <= last_batch_id)
        return lit(
            prior_progress.select(F.max("newest").cast("string")).first()[0]
        ).cast("timestamp")

    # Check lateness against the previous batch's watermark, which derives from the batches before it.
    watermark = get_max_event_time(batch_id - 2) - lit(lateness).cast("interval")
    is_late = col("window.end") <= watermark
    reason = when(col("is_future"), "future").when(is_late, "late")
    events = batch_df.withColumn("window", window("created_date", WINDOW_DURATION))
    uncounted = events.withColumn("reason", reason).dropna(subset="reason")

    max_event_time = greatest(F.max("created_date"), get_max_event_time(batch_id - 1))
    batch_progress = batch_df.filter(~col("is_future")).select(
        lit(batch_id).cast("long"), max_event_time
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_days(TABLE, batch_df.dropna(subset="window_start")),
        lambda: warehouse.replace_days(tables.UNCOUNTED_REQUESTS, uncounted),
        lambda: warehouse.replace(_PROGRESS, progress.union(batch_progress)),
    )
