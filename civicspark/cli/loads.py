"""Commands that ingest data into the raw tables."""

from __future__ import annotations

from argparse import ArgumentTypeError, Namespace
from datetime import date

from pyspark.sql import SparkSession

from civicspark import city
from civicspark.cli.options import (
    DAYS,
    INBOX,
    OUTPUT,
    WAREHOUSE,
    day_range,
    write_or_show,
    option,
)
from civicspark.days import DayRange
from civicspark.plans import feed_loads, imports, table_loads
from civicspark.sources.csv_files import read_csv_folder
from civicspark.sources.inputs import read_documents, read_table
from civicspark.sources.outcomes import OUTCOME
from civicspark.sources.parquet_exports import read_export_files
from civicspark.warehouse import Table, Warehouse, tables

_RAW_NAMES = [table.name for table in tables.RAW]


def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Initialize the raw tables from Parquet exports with matching names."""
    raw_tables = [tables.BY_NAME[name] for name in args.only]
    imports.import_raw_tables(Warehouse(spark, args.warehouse), args.inbox, raw_tables)


def append(spark: SparkSession, args: Namespace) -> None:
    """Append Parquet exports with varying schemas to a raw table.

    An unregistered table uses an inferred schema and the partitioning and clustering options.
    """
    day_col = args.day_of and f"{args.day_of}_day"
    custom = Table(
        "raw", args.table, day=day_col, day_of=args.day_of, cluster=tuple(args.cluster)
    )
    table = tables.BY_NAME[args.table] if args.table in _RAW_NAMES else custom
    exports = read_export_files(spark, args.paths)
    report = imports.append_exports(Warehouse(spark, args.warehouse), table, exports)
    write_or_show(report.refused)
    print(
        f"added {report.row_count} rows to {table.name}, and refused the exports above"
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Decode a feed's input documents into the landing directory without loading any tables."""
    feed = feed_loads.FEEDS[args.feed]
    documents = read_documents(spark, args.inbox, feed.documents)
    landing = feed_loads.land_feed(Warehouse(spark, args.warehouse), feed, documents)
    write_or_show(landing.faults.select(documents.columns[0], *feed.extract, OUTCOME))
    print(
        f"{landing.row_count} rows and {landing.fault_count} faulty documents in {landing.path}"
    )


def load_requests(spark: SparkSession, args: Namespace) -> None:
    """Overwrite each daily partition that has service requests in the input pages."""
    pages = read_documents(spark, args.inbox, "request_pages")
    _print_load_summary(
        feed_loads.load_requests(Warehouse(spark, args.warehouse), pages, args.days)
    )


def backfill_requests(spark: SparkSession, args: Namespace) -> None:
    """Backfill requests for a date range and report daily row counts before and after."""
    pages = read_documents(spark, args.inbox, "request_pages")
    counts = feed_loads.backfill_requests(
        Warehouse(spark, args.warehouse), pages, args.days
    )
    write_or_show(counts.orderBy("day"), args.output)


def load_incidents(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the full date range of each input police extract."""
    days = DayRange.half_open(*args.range) if args.range else None
    pages = read_documents(spark, args.inbox, "incident_pages")
    _print_load_summary(
        feed_loads.load_incidents(
            Warehouse(spark, args.warehouse), pages, args.source, days
        )
    )


def load_alerts(spark: SparkSession, args: Namespace) -> None:
    """Overwrite each polled day of transit alerts with its latest valid snapshot."""
    feeds = read_documents(spark, args.inbox, "alert_feeds")
    _print_load_summary(
        feed_loads.load_alerts(Warehouse(spark, args.warehouse), feeds, args.days)
    )


def load_census(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the census tracts with the latest valid vintage."""
    responses = read_table(spark, args.inbox, "geo_responses")
    report = table_loads.load_census(
        Warehouse(spark, args.warehouse), responses, args.vintage
    )
    write_or_show(report.vintages.orderBy("vintage"))


def load_crosswalk(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the tract-to-neighborhood crosswalk with the latest readable vintage."""
    responses = read_table(spark, args.inbox, "geo_responses")
    report = table_loads.load_crosswalk(
        Warehouse(spark, args.warehouse), responses, args.vintage
    )
    write_or_show(report.vintages.orderBy("vintage"))


def convert_buildings(spark: SparkSession, args: Namespace) -> None:
    """Convert a directory of building-attribute CSV files to one typed Parquet table."""
    warehouse = Warehouse(spark, args.warehouse)
    records = read_csv_folder(spark, args.files)
    row_count = table_loads.convert_buildings(warehouse, records, args.text)
    print(f"{row_count} rows in {warehouse.path(tables.BUILDINGS)}")


def _table_name(text: str) -> str:
    if not text.isidentifier():
        raise ArgumentTypeError(
            "a table's name has only letters, digits and underscores"
        )
    return text


def _print_load_summary(report: feed_loads.LoadReport) -> None:
    statuses = report.extracts.drop("rows_per_day")
    write_or_show(statuses.orderBy(*statuses.columns))
    print(
        f"loaded {sum(report.rows_per_day.values())} rows into {len(report.rows_per_day)} days"
    )


_VINTAGE = option("--vintage", "load this year's instead of the newest", type=int)

COMMANDS = {
    "import": (
        import_tables,
        WAREHOUSE,
        INBOX,
        option(
            "--only",
            "just these tables",
            nargs="+",
            choices=_RAW_NAMES,
            default=_RAW_NAMES,
        ),
    ),
    "append": (
        append,
        WAREHOUSE,
        option("table", "the raw table to add to", type=_table_name),
        option("paths", "Parquet files or folders", nargs="+"),
        option(
            "--day-of",
            "for a table of your own, the time column that makes its day folders",
        ),
        option(
            "--cluster", "and the columns that it is sorted by", nargs="+", default=()
        ),
    ),
    "land": (
        land,
        WAREHOUSE,
        INBOX,
        option("feed", "which one", choices=feed_loads.FEEDS),
    ),
    "load-requests": (load_requests, WAREHOUSE, INBOX, DAYS),
    "backfill-requests": (
        backfill_requests,
        WAREHOUSE,
        INBOX,
        option("days", "FIRST..LAST with both included", type=day_range),
        OUTPUT,
    ),
    "load-incidents": (
        load_incidents,
        WAREHOUSE,
        INBOX,
        option(
            "--source", "only this source's extracts", choices=city.INCIDENT_SOURCES
        ),
        option(
            "--range",
            "only the days from START up to, but not on, END",
            nargs=2,
            metavar=("START", "END"),
            type=date.fromisoformat,
        ),
    ),
    "load-alerts": (load_alerts, WAREHOUSE, INBOX, DAYS),
    "load-census": (load_census, WAREHOUSE, INBOX, _VINTAGE),
    "load-crosswalk": (load_crosswalk, WAREHOUSE, INBOX, _VINTAGE),
    "convert-buildings": (
        convert_buildings,
        WAREHOUSE,
        option("files", "folder of CSV files"),
        option(
            "--text",
            "keep these columns as text",
            nargs="+",
            type=str.lower,
            default=(),
        ),
    ),
}
