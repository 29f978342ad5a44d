"""Load fetched requests, police reports and alerts into the day-partitioned raw tables.

All three feeds share the same load logic. An *extract* is the set of documents from one fetch. One
bad document rejects the entire extract, because overwriting a partition with partial data would
lose rows. Each valid extract covers a set of days, and each day is overwritten by the latest extract
that covers it. This is equivalent to applying the extracts in order, but writes each partition once.

Table metadata tracks the source extract of each partition, so later runs skip a partition unless
they have a newer extract or more rows from the same one. A valid, fully loaded extract is not
decoded again until it gains a document.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_date,
    try_element_at,
    when,
    zeroifnull,
)

from civicspark import city
from civicspark.days import DayRange
from civicspark.functions.numbers import total
from civicspark.operators.lookups import broadcast_if_small
from civicspark.operators.relational import (
    create_literal_frame,
    count_by,
    deduplicate_by_key,
    union_by_name,
)
from civicspark.schemas import DATE, LONG, columns
from civicspark.session import materialize
from civicspark.sources.alert_feeds import decode_alert_feeds
from civicspark.sources.json_pages import decode_incident_pages, decode_request_pages
from civicspark.sources.outcomes import ERROR_OUTCOMES, OUTCOME, RECORD
from civicspark.warehouse import Table, Warehouse, tables
from civicspark.warehouse.landing import LandingResult, write_to_landing
from civicspark.warehouse.stale_days import mark_stale

log = logging.getLogger(__name__)

_APPLIED = Table("loads", "applied")
_SETTLED = Table("loads", "settled")


@dataclass(frozen=True)
class Feed:
    """Load configuration for one feed.

    ``documents`` is the name of the input table holding the fetched documents.
    ``extract`` lists the key columns of an extract, which also order the extracts.
    ``folders`` maps landing partition columns to SQL expressions over a record. ``claimed_days`` is
    a SQL expression for the days an extract covers, over its key columns, its ``row_count`` and
    its ``rows_per_day`` map.
    """

    name: str
    documents: str
    decode: Callable[[DataFrame], DataFrame]
    table: Table
    audit: Table
    extract: tuple[str, ...]
    folders: Mapping[str, str]
    claimed_days: str


# A day without requests most likely indicates a gap in the source data, so it is not overwritten.
REQUESTS = Feed(
    "requests",
    "request_pages",
    decode_request_pages,
    tables.RAW_REQUESTS,
    tables.REQUEST_EXTRACTS,
    extract=("fetched_at", "window_start", "window_end"),
    folders={"created_day": "to_date(created_date)"},
    claimed_days="map_keys(rows_per_day)",
)

# A police extract covers its entire window, unless it has no rows at all.
INCIDENTS = Feed(
    "incidents",
    "incident_pages",
    decode_incident_pages,
    tables.RAW_INCIDENTS,
    tables.INCIDENT_EXTRACTS,
    extract=("fetched_at", "source_dataset", "window_start", "window_end"),
    folders={
        "source": "source_dataset",
        "start_date": "window_start",
        "end_date": "window_end",
    },
    claimed_days="IF(row_count > 0, sequence(window_start, date_sub(window_end, 1)), NULL)",
)

# A snapshot without alerts is valid data and clears that day's partition.
ALERTS = Feed(
    "alerts",
    "alert_feeds",
    decode_alert_feeds,
    tables.RAW_ALERTS,
    tables.ALERT_EXTRACTS,
    extract=("snapshot_ts",),
    folders={"snapshot_date": "to_date(snapshot_ts)"},
    claimed_days="array(to_date(snapshot_ts))",
)

FEEDS = {feed.name: feed for feed in (REQUESTS, INCIDENTS, ALERTS)}


@dataclass(frozen=True)
class LoadReport:
    """A load's landing result, extract validation results and row count per overwritten day."""

    landing: LandingResult
    extracts: DataFrame
    rows_per_day: Mapping[date, int]

    @property
    def refused(self) -> DataFrame:
        """The extracts rejected because of an unreadable or invalid document."""
        return self.extracts.filter("is_refused")


def land_feed(
    warehouse: Warehouse, feed: Feed, documents: DataFrame, run: str = "all"
) -> LandingResult:
    """Decode a feed's documents into the landing zone, overwriting only this ``run``'s output."""
    partition_cols = {
        name: expr(expression) for name, expression in feed.folders.items()
    }
    return write_to_landing(
        warehouse, f"{feed.name}/{run}", feed.decode(documents), partition_cols
    )


def load_requests(
    warehouse: Warehouse, pages: DataFrame, days: DayRange | None = None
) -> LoadReport:
    """Overwrite each day partition that has requests in ``pages``, optionally limited to ``days``.

    This loads late-arriving rows and corrections without duplicates, and drops withdrawn requests.
    """
    if days:
        pages = pages.filter(_window_overlaps(days))
    return _load_feed(warehouse, REQUESTS, pages, days, run=str(days or "all"))


def load_incidents(
    warehouse: Warehouse,
    pages: DataFrame,
    source: str | None = None,
    days: DayRange | None = None,
) -> LoadReport:
    """Overwrite the full window of each police extract, regardless of the existing rows' source.

    ``source`` and ``days`` limit the load to one source's extracts and to part of their windows.
    """
    if source is not None:
        if source not in city.INCIDENT_SOURCES:
            raise ValueError(
                f"the source must be one of {city.INCIDENT_SOURCES}, not {source!r}"
            )
        pages = pages.filter(col("source_dataset") == source)
    if days:
        pages = pages.filter(_window_overlaps(days))
    return _load_feed(
        warehouse, INCIDENTS, pages, days, run=f"{source or 'both'}_{days or 'all'}"
    )


def load_alerts(
    warehouse: Warehouse, feeds: DataFrame, days: DayRange | None = None
) -> LoadReport:
    """Overwrite each polled day with its latest valid snapshot, optionally limited to ``days``."""
    if days:
        feeds = feeds.filter(days.covers(to_date("snapshot_ts")))
    return _load_feed(warehouse, ALERTS, feeds, days, run=str(days or "all"))


def backfill_requests(
    warehouse: Warehouse, pages: DataFrame, days: DayRange
) -> DataFrame:
    """Reload requests for a date range and return daily row counts: before, loaded and after."""
    table = REQUESTS.table

    def count_rows_per_day(count_col: str) -> DataFrame:
        return count_by(
            warehouse.scan(table, days), [col(table.day).alias("day")], count_col
        )

    warehouse.create(table)
    counts_before = materialize(count_rows_per_day("rows_before"))
    pages = pages.filter(_window_overlaps(days))
    report = _load_feed(warehouse, REQUESTS, pages, days, run=str(days), again=True)
    count_records = [
        {"day": day, "rows_loaded": report.rows_per_day.get(day, 0)} for day in days
    ]
    counts_loaded = create_literal_frame(
        warehouse.spark, count_records, columns(day=DATE, rows_loaded=LONG)
    )
    return (
        union_by_name([counts_before, counts_loaded, count_rows_per_day("rows_after")])
        .groupBy("day")
        .agg(
            *[
                total(name).alias(name)
                for name in ("rows_before", "rows_loaded", "rows_after")
            ]
        )
        .withColumn(
            "total_rows_loaded", lit(sum(report.rows_per_day.values())).cast("long")
        )
    )


def validate_extracts(feed: Feed, entries: DataFrame) -> DataFrame:
    """Return each extract's total and daily row counts, bad document count and rejection flag."""
    daily_counts = entries.groupBy(
        *feed.extract, to_date(feed.table.day_of).alias("day")
    ).agg(
        count_if(col(OUTCOME) == RECORD).alias("rows"),
        count_if(col(OUTCOME).isin(*ERROR_OUTCOMES)).alias("faults"),
    )
    days_with_rows = collect_list(when(col("rows") > 0, struct("day", "rows")))
    return daily_counts.groupBy(*feed.extract).agg(
        F.sum("rows").alias("row_count"),
        F.sum("faults").alias("faulty_documents"),
        (F.sum("faults") > 0).alias("is_refused"),
        map_from_entries(sort_array(days_with_rows)).alias("rows_per_day"),
    )


def _load_feed(
    warehouse: Warehouse,
    feed: Feed,
    documents: DataFrame,
    days: DayRange | None,
    run: str,
    again: bool = False,
) -> LoadReport:
    """Land, validate and apply extracts. With ``again``, also reload those already applied."""
    table = feed.table
    warehouse.create(table)
    metadata = warehouse.notes(table)
    document_counts = count_by(documents, feed.extract, "documents")
    previous_results = []
    if metadata.has(_SETTLED) and not again:
        unchanged = materialize(
            metadata.read(_SETTLED).join(document_counts, document_counts.columns)
        )
        previous_results.append(unchanged.drop("documents"))
        unchanged_keys = broadcast_if_small(unchanged.select(*feed.extract))
        documents = documents.join(unchanged_keys, list(feed.extract), "left_anti")
    landing = land_feed(warehouse, feed, documents, run)
    validation_results = union_by_name(
        [validate_extracts(feed, landing.entries), *previous_results]
    )
    extracts = warehouse.publish(feed.audit, validation_results)
    if landing.fault_count:
        log.warning(
            "refused some extracts of %s; see %s", feed.name, warehouse.path(feed.audit)
        )

    rows_per_day = _overwrite_day_partitions(
        warehouse, feed, landing, _latest_valid_extracts(feed, extracts, days), again
    )
    if not days:
        valid_extracts = extracts.filter(~col("is_refused"))
        metadata.replace(
            _SETTLED, valid_extracts.join(document_counts, list(feed.extract))
        )
    return LoadReport(landing, extracts, rows_per_day)


def _overwrite_day_partitions(
    warehouse: Warehouse,
    feed: Feed,
    landing: LandingResult,
    candidates: DataFrame,
    again: bool,
) -> dict[date, int]:
    """Overwrite the day partitions superseded by ``candidates`` and return their row counts."""
    table = feed.table
    metadata = warehouse.notes(feed.table)
    applied = metadata.read(_APPLIED) if metadata.has(_APPLIED) else candidates.limit(0)
    # Safe to collect: one small row per day, regardless of the number of extracts or records.
    to_apply = materialize(_filter_newer_extracts(feed, candidates, applied, again))
    if not (rows_per_day := dict(to_apply.select(table.day, "rows_loaded").collect())):
        return rows_per_day

    mark_stale(warehouse, table, to_apply)
    records = landing.records.withColumn(table.day, to_date(table.day_of)).join(
        broadcast(to_apply), [table.day, *feed.extract], "left_semi"
    )
    warehouse.replace_days(
        table, records, emptied=[day for day, n in rows_per_day.items() if not n]
    )
    metadata.replace(
        _APPLIED,
        deduplicate_by_key(
            union_by_name([applied, to_apply]), [table.day], to_apply.columns
        ),
    )
    log.info(
        "%s: %d rows on %d days",
        table.name,
        sum(rows_per_day.values()),
        len(rows_per_day),
    )
    return rows_per_day


def _latest_valid_extracts(
    feed: Feed, extracts: DataFrame, days: DayRange | None
) -> DataFrame:
    """Return the latest valid extract covering each day, with its ``rows_loaded``."""
    day_col = feed.table.day
    valid_extracts = extracts.filter(~col("is_refused"))
    candidates = valid_extracts.withColumn(day_col, explode(expr(feed.claimed_days)))
    if days:
        candidates = candidates.filter(days.covers(day_col))
    rows_loaded = zeroifnull(try_element_at("rows_per_day", day_col)).alias(
        "rows_loaded"
    )
    return deduplicate_by_key(
        candidates.select(day_col, *feed.extract, rows_loaded), [day_col], feed.extract
    )


def _filter_newer_extracts(
    feed: Feed, candidates: DataFrame, applied: DataFrame, include_equal: bool
) -> DataFrame:
    """Return the candidates with a higher version than the extract last applied to their day."""
    day_col = feed.table.day
    version = struct(*feed.extract, "rows_loaded")
    supersedes = version >= col("held") if include_equal else version > col("held")
    joined = candidates.join(
        applied.select(day_col, version.alias("held")), day_col, "left"
    )
    return joined.filter(col("held").isNull() | supersedes).drop("held")


def _window_overlaps(days: DayRange) -> Column:
    return (col("window_start") <= days.last) & (col("window_end") > days.first)
