"""Scheduled jobs that load pending input, rebuild and validate tables, retrain and score.

Every stage overwrites its own output, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta

from civicspark.days import DayRange
from civicspark.models.resolution import TREES
from civicspark.models.risk import ForestConfig
from civicspark.plans import feed_loads, resolution, risk, table_loads
from civicspark.plans.checks import FailedChecksError
from civicspark.plans.rebuild import rebuild
from civicspark.session import run_concurrently
from civicspark.sources.inputs import read_documents, read_table
from civicspark.warehouse import Table, Warehouse, tables

STAGES = ("incidents", "requests", "alerts", "marts", "training", "scoring")
LOOK_BACK_DAYS = 7

DEMOGRAPHIC_TABLES = (
    tables.CLEAN_CENSUS,
    tables.CLEAN_CROSSWALK,
    tables.NEIGHBORHOODS,
    tables.RISK_FEATURES,
)
DAILY_TABLES = (
    tables.INCIDENT_FACT,
    tables.STREET_SIGNALS,
    tables.CLEAN_ALERTS,
    *DEMOGRAPHIC_TABLES,
    tables.AREA_INDEX,
    tables.AREA_LABELS,
)
REQUEST_TABLES = (
    tables.REQUEST_FACT,
    tables.DIM_BUILDING,
    tables.DIM_REQUEST_TYPE,
    tables.DIM_GEO,
    tables.REQUEST_VOLUME_DAILY,
    tables.RESOLUTION_FEATURES,
)


def daily_refresh(
    warehouse: Warehouse,
    input_dir: str,
    now: datetime,
    days: DayRange | None = None,
    look_back_days: int = LOOK_BACK_DAYS,
    skip: Collection[str] = (),
    stop_on_failed_check: bool = False,
    incremental: bool = True,
    forest: ForestConfig = ForestConfig(),
) -> None:
    """Run all ``STAGES`` except those in ``skip`` on the documents in ``input_dir``.

    By default, all pending documents are loaded. With ``days``, police reports and requests are
    limited to that range. The request range is extended back to ``look_back_days`` before ``now``
    to capture late-arriving rows and updates. Loads are merged into the large tables, which are
    rebuilt instead if ``incremental`` is false. A failing stage raises, and no later stage runs.
    """
    if unknown := set(skip) - set(STAGES):
        raise ValueError(f"no such stages: {sorted(unknown)}")
    spark = warehouse.spark
    request_days = days and _with_look_back(days, now.date(), look_back_days)
    loaders = {
        "incidents": lambda: feed_loads.load_incidents(
            warehouse, read_documents(spark, input_dir, "incident_pages"), days=days
        ),
        "requests": lambda: feed_loads.load_requests(
            warehouse, read_documents(spark, input_dir, "request_pages"), request_days
        ),
        "alerts": lambda: feed_loads.load_alerts(
            warehouse, read_documents(spark, input_dir, "alert_feeds")
        ),
    }
    run_concurrently(
        spark, *[loader for stage, loader in loaders.items() if stage not in skip]
    )

    if "marts" not in skip:
        _rebuild_tables(warehouse, now, DAILY_TABLES, stop_on_failed_check, incremental)

    if "training" not in skip:
        risk.train(warehouse, warehouse.read(tables.RISK_FEATURES), forest)

    if "scoring" not in skip:
        risk.publish_latest(warehouse)


def request_refresh(
    warehouse: Warehouse,
    input_dir: str,
    now: datetime,
    days: DayRange | None = None,
    stop_on_failed_check: bool = False,
    incremental: bool = True,
    trees: int = TREES,
) -> None:
    """Run the nightly job: load request pages, then refresh their marts, model and estimates."""
    pages = read_documents(warehouse.spark, input_dir, "request_pages")
    feed_loads.load_requests(warehouse, pages, days)
    _rebuild_tables(warehouse, now, REQUEST_TABLES, stop_on_failed_check, incremental)
    features = warehouse.read(tables.RESOLUTION_FEATURES)
    resolution.train(warehouse, features, trees)
    resolution.score(warehouse, features)


def demographic_refresh(
    warehouse: Warehouse,
    input_dir: str,
    now: datetime,
    stop_on_failed_check: bool = False,
    forest: ForestConfig = ForestConfig(),
) -> None:
    """Run the yearly job: load the census and crosswalk, then refresh everything downstream."""
    responses = read_table(warehouse.spark, input_dir, "geo_responses")
    run_concurrently(
        warehouse.spark,
        lambda: table_loads.load_census(warehouse, responses),
        lambda: table_loads.load_crosswalk(warehouse, responses),
    )
    _rebuild_tables(
        warehouse, now, DEMOGRAPHIC_TABLES, stop_on_failed_check, incremental=False
    )
    risk.train(warehouse, warehouse.read(tables.RISK_FEATURES), forest)
    risk.publish_latest(warehouse)


def _rebuild_tables(
    warehouse: Warehouse,
    now: datetime,
    targets: Collection[Table],
    strict: bool,
    incremental: bool,
) -> None:
    names = [table.name for table in targets]
    report = rebuild(
        warehouse, now, names, skip_after_failed_check=strict, incremental=incremental
    )
    if strict and report.failed:
        raise FailedChecksError(report.failed)


def _with_look_back(days: DayRange, today: date, look_back_days: int) -> DayRange:
    return DayRange(min(days.first, today - timedelta(days=look_back_days)), days.last)
