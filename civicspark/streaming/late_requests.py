"""Upsert late and corrected service requests from a stream of fetched pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit, struct
from pyspark.sql.streaming import StreamingQuery

from civicspark import schemas
from civicspark.days import distinct_days
from civicspark.operators.lookups import KeySet
from civicspark.operators.relational import (
    deduplicate_by_key,
    deduplicate_and_partition_by_day,
)
from civicspark.plans.feed_loads import REQUESTS, land_feed
from civicspark.session import materialize
from civicspark.sources.inputs import repartition_documents
from civicspark.streaming import batches
from civicspark.warehouse import Table, Warehouse, tables
from civicspark.warehouse.upsert import recover_pending_upsert, upsert

log = logging.getLogger(__name__)

TABLE = tables.CURRENT_REQUESTS
KEY = TABLE.key
LOOKBACK_DAYS = 7

# Keep the latest fetch, breaking ties by the greatest row. This total ordering makes the result
# independent of arrival order.
_VERSION_COLUMNS = ["fetched_at", *schemas.RAW_REQUESTS.names]

# Every day partition that has held each key, sorted by key. Stale entries only cost an extra read.
KEY_PARTITION_INDEX = Table(
    "index",
    "key_days",
    schemas.columns(**{KEY: schemas.TEXT, TABLE.day: schemas.DATE}),
    cluster=(KEY,),
)

# Every batch adds a small file to the index, so rebuild it periodically to compact it.
_BATCHES_PER_INDEX = 1000


def follow_pages(
    warehouse: Warehouse, pages: DataFrame, stored: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains one row per request in ``current_requests``.

    The first run seeds the table from the ``stored`` raw requests, which any fetch supersedes.
    """
    if not warehouse.has(TABLE):
        seed_records = stored.withColumn("fetched_at", lit(None).cast("timestamp"))
        latest = deduplicate_and_partition_by_day(
            seed_records, [KEY], _VERSION_COLUMNS, TABLE.day_of
        )
        warehouse.replace(TABLE, latest, gathered=True)
    return batches.start(warehouse, TABLE, pages, process_batch, every)


def process_batch(warehouse: Warehouse, pages: DataFrame, batch_id: int) -> None:
    """Land the pages and upsert the records that are new or supersede the stored version.

    Only records created in the seven days before their fetch are considered. An unreadable page is
    reported during landing and doesn't affect the rest of the batch.
    """
    recover_pending_upsert(warehouse, TABLE)
    landing = land_feed(
        warehouse,
        REQUESTS,
        repartition_documents(pages),
        run=f"stream_batch_{batch_id}",
    )
    age_days = datediff("fetched_at", "created_date")
    recent = landing.records.filter(age_days.between(1, LOOKBACK_DAYS))
    fetched = materialize(
        deduplicate_by_key(recent.select(*TABLE.schema.names), [KEY], _VERSION_COLUMNS)
    )

    metadata_store = warehouse.notes(TABLE)
    keys = KeySet(fetched, KEY)
    if batch_id % _BATCHES_PER_INDEX == 0 or not metadata_store.has(
        KEY_PARTITION_INDEX
    ):
        metadata_store.replace(KEY_PARTITION_INDEX, warehouse.scan(TABLE))
    days = distinct_days(
        keys.rows_of(metadata_store.read(KEY_PARTITION_INDEX), KEY), TABLE.day
    )
    existing = keys.rows_of(warehouse.scan(TABLE, days), KEY).select(
        col(KEY).alias("held_key"), TABLE.day, struct(*_VERSION_COLUMNS).alias("held")
    )
    changes = materialize(
        fetched.join(existing, col(KEY).eqNullSafe(col("held_key")), "left")
        .filter(col("held").isNull() | (struct(*_VERSION_COLUMNS) > col("held")))
        .select(*fetched.columns, TABLE.day, col("held").isNotNull().alias("replaces"))
    )
    metadata_store.append(KEY_PARTITION_INDEX, TABLE.shape(changes))
    rewritten_day_count = upsert(
        warehouse, TABLE, outgoing=changes.filter("replaces"), incoming=changes
    )
    log.info("%s: batch %d rewrote %d days", TABLE.name, batch_id, rewritten_day_count)
