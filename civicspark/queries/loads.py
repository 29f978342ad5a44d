"""Land and load pending documents from a data folder and return the results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from civicspark import schemas
from civicspark.days import DayRange
from civicspark.operators.relational import create_literal_frame, union_by_name
from civicspark.plans import feed_loads, merges, table_loads
from civicspark.plans.imports import append_exports, import_raw_tables
from civicspark.queries.dataset import Dataset
from civicspark.session import run_concurrently
from civicspark.sources.csv_files import parse_csv_bodies, cast_to_schema
from civicspark.sources.inputs import read_documents, read_table
from civicspark.warehouse import Table, Warehouse, tables

BACKFILL_DAYS = DayRange(date(2024, 12, 1), date(2024, 12, 7))

_PAGE_COLUMNS = ("page_id", "record_no", "fetched_at")


def land_request_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Land the fetched request pages, partitioned by day, and return their records."""
    records = _land_records(spark, folder, feed_loads.REQUESTS)
    return records.select(*_PAGE_COLUMNS, *schemas.RAW_REQUESTS.names)


def land_incident_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Land the fetched incident pages by source and window and return their records."""
    records = _land_records(spark, folder, feed_loads.INCIDENTS)
    return records.select(*_PAGE_COLUMNS, *schemas.RAW_INCIDENTS.names)


def land_alert_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Land the polled alerts by snapshot day and return one row per alert and active period."""
    return _land_records(spark, folder, feed_loads.ALERTS).select(
        "feed_id", *schemas.RAW_ALERTS.names
    )


def extract_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the three feed loads and return each pending extract's validation results."""
    validation_results = union_by_name(
        feed_loads.validate_extracts(
            feed, feed.decode(read_documents(spark, folder, feed.documents))
        )
        .withColumn("feed", lit(feed.name))
        .withColumnRenamed("snapshot_ts", "fetched_at")
        for feed in feed_loads.FEEDS.values()
    )
    return validation_results.select(
        "feed",
        *feed_loads.INCIDENTS.extract,
        "row_count",
        "faulty_documents",
        "is_refused",
    )


def load_request_days(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the days covered by each pending extract and return the raw requests."""
    warehouse = _seed_warehouse(spark, folder, tables.RAW_REQUESTS)
    feed_loads.load_requests(warehouse, read_documents(spark, folder, "request_pages"))
    return warehouse.read(tables.RAW_REQUESTS)


def backfill_request_days(
    spark: SparkSession, folder: str, days: DayRange = BACKFILL_DAYS
) -> DataFrame:
    """Backfill requests for ``days`` and return each day's previous, loaded and final row counts."""
    warehouse = _seed_warehouse(spark, folder, tables.RAW_REQUESTS)
    pages = read_documents(spark, folder, "request_pages")
    return feed_loads.backfill_requests(warehouse, pages, days)


def load_incident_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the window covered by each pending extract and return the raw incidents."""
    warehouse = _seed_warehouse(spark, folder, tables.RAW_INCIDENTS)
    feed_loads.load_incidents(
        warehouse, read_documents(spark, folder, "incident_pages")
    )
    return warehouse.read(tables.RAW_INCIDENTS)


def load_alert_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite each polled day with its latest valid snapshot and return the raw alerts."""
    warehouse = _seed_warehouse(spark, folder, tables.RAW_ALERTS)
    feed_loads.load_alerts(warehouse, read_documents(spark, folder, "alert_feeds"))
    return warehouse.read(tables.RAW_ALERTS)


def load_census_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the raw census table with the latest valid vintage and return it."""
    warehouse = _seed_warehouse(spark, folder, tables.RAW_CENSUS)
    table_loads.load_census(warehouse, read_table(spark, folder, "geo_responses"))
    return warehouse.read(tables.RAW_CENSUS)


def load_tract_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the raw crosswalk table with the latest parseable vintage and return it."""
    warehouse = _seed_warehouse(spark, folder, tables.RAW_CROSSWALK)
    table_loads.load_crosswalk(warehouse, read_table(spark, folder, "geo_responses"))
    return warehouse.read(tables.RAW_CROSSWALK)


def append_raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Append the records of every parseable export and return the raw requests."""
    warehouse = _seed_warehouse(spark, folder, tables.RAW_REQUESTS)
    exports = read_documents(spark, folder, "request_exports")
    append_exports(
        warehouse, tables.RAW_REQUESTS, exports.withColumnRenamed("export_id", "export")
    )
    return warehouse.read(tables.RAW_REQUESTS)


def convert_building_files(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the building CSV files to a table and return the columns used by reports."""
    warehouse = Warehouse.scratch(spark)
    files = read_documents(spark, folder, "building_files")
    string_columns = [
        field.name for field in schemas.BUILDINGS if field.dataType == schemas.TEXT
    ]
    if not table_loads.convert_buildings(
        warehouse, parse_csv_bodies(files), keep_text=string_columns
    ):
        return create_literal_frame(spark, [], schemas.BUILDINGS)
    return cast_to_schema(warehouse.read(tables.BUILDINGS), schemas.BUILDINGS)


def merge_incident_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Merge pending extracts into the incident fact and report the inserts, updates and deletes."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.replace(tables.RAW_INCIDENTS, data.raw(tables.RAW_INCIDENTS)),
        lambda: warehouse.replace(tables.INCIDENT_FACT, data.incidents()),
    )
    feed_loads.load_incidents(warehouse, data.documents("incident_pages"))
    return merges.merge_incident_fact(warehouse)


def _land_records(spark: SparkSession, folder: str, feed: feed_loads.Feed) -> DataFrame:
    documents = read_documents(spark, folder, feed.documents)
    return feed_loads.land_feed(Warehouse.scratch(spark), feed, documents).records


def _seed_warehouse(spark: SparkSession, folder: str, table: Table) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    import_raw_tables(warehouse, folder, [table])
    return warehouse
