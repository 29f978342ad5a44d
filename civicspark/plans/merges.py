"""Incrementally merge new loads into the cleaned tables, without a full rebuild.

A merge shuffles and writes only the day partitions that changed, and reads at most the key column
from the others. An interrupted merge is completed by the next one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from civicspark import schemas
from civicspark.days import distinct_days
from civicspark.operators.alerts import clean_alerts
from civicspark.operators.incidents import build_change_log, incident_fact
from civicspark.operators.lookups import KeySet
from civicspark.operators.relational import diff_by_key
from civicspark.operators.requests import request_fact, street_signals
from civicspark.session import materialize, run_concurrently
from civicspark.warehouse import Table, Warehouse, tables
from civicspark.warehouse.stale_days import mark_current, get_stale_days
from civicspark.warehouse.upsert import recover_pending_upsert, read_rows_by_key, upsert

log = logging.getLogger(__name__)

# Pre-images of merged rows, retained until their changes are written to the change log.
_UNLISTED = Table(
    "merge",
    "unlisted",
    schemas.columns(complaint_id=schemas.TEXT, old=schemas.INCIDENT_FACT),
)


def merge_incident_fact(warehouse: Warehouse) -> DataFrame:
    """Update the incident fact to match a full rebuild, and log its inserts, updates and deletes.

    The change log includes changes that interrupted runs applied but did not log.
    """
    table = tables.INCIDENT_FACT
    metadata, key = warehouse.notes(table), table.key
    changes = _compute_changes(warehouse, tables.RAW_INCIDENTS, table, incident_fact)
    pre_images = changes.select(key, "old")
    if (
        is_resuming := metadata.has(_UNLISTED)
        and not metadata.read(_UNLISTED).isEmpty()
    ):
        pending = metadata.read(_UNLISTED)
        pre_images = pending.union(KeySet(pending, key).rows_not_of(pre_images, key))
    pre_images = metadata.publish(_UNLISTED, pre_images)

    _apply_changes(warehouse, table, changes)
    if is_resuming:
        post_images = read_rows_by_key(
            warehouse, table, KeySet(pre_images, key)
        ).select(*table.schema.names)
        changes = diff_by_key(_select_diff_side(pre_images, "old"), post_images, key)
    change_log = warehouse.publish(tables.INCIDENT_CHANGES, build_change_log(changes))
    metadata.clear(_UNLISTED)
    return change_log


def merge_request_fact(warehouse: Warehouse) -> None:
    """Update the request fact to match a full rebuild."""
    table = tables.REQUEST_FACT
    _apply_changes(
        warehouse,
        table,
        _compute_changes(warehouse, tables.RAW_REQUESTS, table, request_fact),
    )


def merge_street_signals(warehouse: Warehouse, now: datetime) -> None:
    """Update the street signals to match a full rebuild.

    The age of open signals is computed at read time, as of ``now``.
    """
    table = tables.STREET_SIGNALS
    transform = partial(street_signals, now=now)
    warehouse.set_clock(table, now)
    _apply_changes(
        warehouse,
        table,
        _compute_changes(warehouse, tables.RAW_REQUESTS, table, transform),
    )


def merge_clean_alerts(warehouse: Warehouse) -> None:
    """Update the clean alerts to match a full rebuild.

    Alerts never move between days, so each stale partition is simply recomputed.
    """
    table = tables.CLEAN_ALERTS
    stale_days = get_stale_days(warehouse, table)
    alerts = materialize(clean_alerts(warehouse.scan(tables.RAW_ALERTS, stale_days)))
    warehouse.replace_days(
        table, alerts, emptied=stale_days - distinct_days(alerts, table.day)
    )
    mark_current(warehouse, table)


def _compute_changes(
    warehouse: Warehouse,
    raw_table: Table,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the diff between a table with one row per key and a full rebuild of it.

    A key can only have changed if it appears in a reloaded raw partition or its current row came
    from one. These keys are recomputed from all their raw versions, since deduplication may now
    select an older version from another partition.
    """
    recover_pending_upsert(warehouse, table)
    stale_days = get_stale_days(warehouse, table)
    key_dfs = [
        warehouse.scan(source, stale_days).select(source.key)
        for source in (table, raw_table)
    ]
    affected_keys = KeySet(
        materialize(key_dfs[0].union(key_dfs[1]).distinct()), table.key
    )

    current_df, raw_df = run_concurrently(
        warehouse.spark,
        lambda: read_rows_by_key(warehouse, table, affected_keys),
        lambda: read_rows_by_key(warehouse, raw_table, affected_keys),
    )
    return materialize(diff_by_key(current_df, transform(raw_df), table.key))


def _apply_changes(warehouse: Warehouse, table: Table, changes: DataFrame) -> None:
    partition_count = upsert(
        warehouse,
        table,
        _select_diff_side(changes, "old"),
        _select_diff_side(changes, "new"),
    )
    mark_current(warehouse, table)
    log.info("%s: rewrote %d days", table.name, partition_count)


def _select_diff_side(changes: DataFrame, side: str) -> DataFrame:
    return changes.filter(col(side).isNotNull()).select(f"{side}.*")
