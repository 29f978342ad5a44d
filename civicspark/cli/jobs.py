"""Commands downstream of the raw tables: rebuilds, data quality checks, models and streams."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from civicspark.cli.options import DAYS, INBOX, WAREHOUSE, write_or_show, option
from civicspark.models.resolution import TREES
from civicspark.models.risk import ForestConfig
from civicspark.plans import checks, merges, rebuild, refresh, resolution, risk
from civicspark.sources.inputs import read_stream, read_table
from civicspark.streaming import (
    alert_snapshots,
    closed_windows,
    late_requests,
    request_windows,
)
from civicspark.warehouse import Warehouse, tables


def daily_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job: load the feeds, rebuild and validate the marts, retrain and score."""
    refresh.daily_refresh(
        Warehouse(spark, args.warehouse),
        args.inbox,
        args.now,
        days=args.days,
        look_back_days=args.look_back_days,
        skip=args.skip,
        stop_on_failed_check=args.strict,
        incremental=not args.full,
        forest=ForestConfig(args.trees),
    )


def request_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the nightly job: load requests, rebuild and validate their marts, retrain and score."""
    refresh.request_refresh(
        Warehouse(spark, args.warehouse),
        args.inbox,
        args.now,
        days=args.days,
        stop_on_failed_check=args.strict,
        incremental=not args.full,
        trees=args.trees,
    )


def demographic_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the yearly job: load the census and crosswalk, then refresh downstream outputs."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.demographic_refresh(
        warehouse, args.inbox, args.now, args.strict, ForestConfig(args.trees)
    )


def rebuild_tables(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and validate the cleaned tables, facts, dimensions, marts and features."""
    report = rebuild.rebuild(
        Warehouse(spark, args.warehouse),
        args.now,
        only=args.only,
        skip_after_failed_check=args.strict,
        incremental=args.incremental,
    )
    write_or_show(
        report.profiles.select("table_name", "row_count", "first_day", "last_day")
    )
    if args.strict and report.failed:
        raise checks.FailedChecksError(report.failed)


def check_tables(spark: SparkSession, args: Namespace) -> None:
    """Run the not-null and uniqueness checks, record the results, and fail if any check fails."""
    warehouse = Warehouse(spark, args.warehouse)
    failures = checks.check_published(warehouse)
    for results_table in (tables.NOT_NULL_CHECKS, tables.UNIQUE_CHECKS):
        write_or_show(
            warehouse.read(results_table).orderBy("passed", "table_name", "column_name")
        )
    if failures:
        raise checks.FailedChecksError(failures)


def merge_incidents(spark: SparkSession, args: Namespace) -> None:
    """Merge police data loaded since the last merge into the incident fact table."""
    changes = merges.merge_incident_fact(Warehouse(spark, args.warehouse))
    write_or_show(changes.groupBy("change").count())


def train_risk(spark: SparkSession, args: Namespace) -> None:
    """Train and save the hourly incident risk model."""
    warehouse = Warehouse(spark, args.warehouse)
    write_or_show(
        risk.train(
            warehouse, warehouse.read(tables.RISK_FEATURES), ForestConfig(args.trees)
        )
    )


def predict_risk(spark: SparkSession, args: Namespace) -> None:
    """Publish the saved risk model's predictions for the latest day, and its feature importance."""
    risk.publish_latest(Warehouse(spark, args.warehouse))


def score_scenarios(spark: SparkSession, args: Namespace) -> None:
    """Score and explain the input scenarios with the saved risk model."""
    warehouse = Warehouse(spark, args.warehouse)
    scores = risk.score_scenarios(
        warehouse,
        read_table(spark, args.inbox, "risk_scenarios"),
        warehouse.scan_latest(tables.RISK_FEATURES, 1),
        warehouse.read(tables.INCIDENT_FACT),
    )
    write_or_show(scores.groupBy("category").count())


def train_resolution(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the request resolution time model."""
    warehouse = Warehouse(spark, args.warehouse)
    write_or_show(
        resolution.train(
            warehouse, warehouse.read(tables.RESOLUTION_FEATURES), args.trees
        )
    )


def score_resolution(spark: SparkSession, args: Namespace) -> None:
    """Publish the saved resolution model's prediction for every resolved request."""
    warehouse = Warehouse(spark, args.warehouse)
    resolution.score(warehouse, warehouse.read(tables.RESOLUTION_FEATURES))


def follow_requests(spark: SparkSession, args: Namespace) -> None:
    """Stream: count requests in five-minute windows, including all late-arriving data."""
    warehouse = Warehouse(spark, args.warehouse)
    requests = read_stream(spark, args.inbox, "raw_requests", args.files_per_batch)
    request_windows.follow_requests(warehouse, requests, args.every).awaitTermination()


def watch_requests(spark: SparkSession, args: Namespace) -> None:
    """Stream: emit each five-minute count once, and quarantine late and future-dated rows."""
    warehouse = Warehouse(spark, args.warehouse)
    requests = read_stream(spark, args.inbox, "raw_requests", args.files_per_batch)
    closed_windows.start_closed_windows_stream(
        warehouse, requests, args.lateness, args.every
    ).awaitTermination()


def follow_pages(spark: SparkSession, args: Namespace) -> None:
    """Stream: upsert late and corrected requests, bootstrapping from the raw requests table."""
    warehouse = Warehouse(spark, args.warehouse)
    pages = read_stream(spark, args.inbox, "request_pages", args.files_per_batch)
    raw_requests = warehouse.read(tables.RAW_REQUESTS)
    late_requests.follow_pages(
        warehouse, pages, raw_requests, args.every
    ).awaitTermination()


def follow_alerts(spark: SparkSession, args: Namespace) -> None:
    """Stream: keep the latest transit alert snapshot for each day."""
    warehouse = Warehouse(spark, args.warehouse)
    feeds = read_stream(spark, args.inbox, "alert_feeds", args.files_per_batch)
    alert_snapshots.follow_alerts(warehouse, feeds, args.every).awaitTermination()


_TREES = option(
    "--trees", "size of the risk model's forest", type=int, default=ForestConfig.trees
)
_BOOSTED_TREES = option("--trees", "number of boosted trees", type=int, default=TREES)
_STRICT = option(
    "--strict", "skip what depends on a failed check, and fail", action="store_true"
)
_INCREMENTAL = option(
    "--incremental",
    "merge the reloaded days into the large tables",
    action="store_true",
)
_FULL = option(
    "--full", "build the large tables anew instead of merging", action="store_true"
)
_STREAM_OPTIONS = (
    WAREHOUSE,
    INBOX,
    option(
        "--every", "keep running, with a batch at this interval, such as '5 minutes'"
    ),
    option(
        "--files-per-batch",
        "spread a backlog over batches of this many files",
        type=int,
    ),
)

COMMANDS = {
    "refresh": (
        daily_refresh,
        WAREHOUSE,
        INBOX,
        DAYS,
        option(
            "--look-back-days",
            "with --days, also reload the requests of this many days before now",
            type=int,
            default=refresh.LOOK_BACK_DAYS,
        ),
        option(
            "--skip",
            "leave out these stages",
            nargs="+",
            choices=refresh.STAGES,
            default=(),
        ),
        _STRICT,
        _FULL,
        _TREES,
    ),
    "refresh-requests": (
        request_refresh,
        WAREHOUSE,
        INBOX,
        DAYS,
        _STRICT,
        _FULL,
        _BOOSTED_TREES,
    ),
    "refresh-demographics": (demographic_refresh, WAREHOUSE, INBOX, _STRICT, _TREES),
    "rebuild": (
        rebuild_tables,
        WAREHOUSE,
        option(
            "--only",
            "just these and any missing table they need",
            nargs="+",
            metavar="TABLE",
        ),
        _STRICT,
        _INCREMENTAL,
    ),
    "check": (check_tables, WAREHOUSE),
    "merge-incidents": (merge_incidents, WAREHOUSE),
    "train-risk": (train_risk, WAREHOUSE, _TREES),
    "predict-risk": (predict_risk, WAREHOUSE),
    "score-scenarios": (score_scenarios, WAREHOUSE, INBOX),
    "train-resolution": (train_resolution, WAREHOUSE, _BOOSTED_TREES),
    "score-resolution": (score_resolution, WAREHOUSE),
    "follow-requests": (follow_requests, *_STREAM_OPTIONS),
    "watch-requests": (
        watch_requests,
        *_STREAM_OPTIONS,
        option(
            "--lateness",
            "how long a window stays open",
            default=closed_windows.LATENESS,
        ),
    ),
    "follow-pages": (follow_pages, *_STREAM_OPTIONS),
    "follow-alerts": (follow_alerts, *_STREAM_OPTIONS),
}
