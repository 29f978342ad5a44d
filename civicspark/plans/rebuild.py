"""Rebuild the cleaned tables, facts, dimensions, marts and features from the raw tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import current_timestamp

from civicspark.operators import area_components, area_index, demographics, marts
from civicspark.operators.alerts import clean_alerts
from civicspark.operators.incidents import incident_fact
from civicspark.operators.relational import filter_latest_days
from civicspark.operators.requests import request_fact, street_signals
from civicspark.operators.resolution_times import resolution_features
from civicspark.operators.risk_features import risk_features
from civicspark.plans import checks, merges
from civicspark.warehouse import Table, Warehouse
from civicspark.warehouse import tables as t

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """Build definition for one table: ``build`` takes the tables in ``reads``, in that order.

    Tables that grow with the full history can also be updated incrementally with ``merge``.
    ``gathered`` means the output of ``build`` is already partitioned by day and ready to write.
    """

    table: Table
    build: Callable[..., DataFrame]
    reads: tuple[Table, ...]
    merge: Callable[[Warehouse], object] | None = None
    gathered: bool = False


@dataclass(frozen=True)
class RebuildReport:
    """Profiles of the built tables, the tables that failed checks and those skipped as a result."""

    profiles: DataFrame
    failed: tuple[str, ...]
    skipped: tuple[str, ...]


@dataclass(frozen=True)
class _BuildResult:
    rows: DataFrame
    profile: Row


def get_build_steps(now: datetime) -> list[Step]:
    """Return the build steps for all derived tables, in dependency order.

    ``now`` is the reference time for signal ages and the holdout period.
    """
    requests = (t.REQUEST_FACT,)
    incidents = (t.INCIDENT_FACT,)
    return [
        _day_partitioned_step(
            t.INCIDENT_FACT, incident_fact, t.RAW_INCIDENTS, merges.merge_incident_fact
        ),
        _day_partitioned_step(
            t.REQUEST_FACT, request_fact, t.RAW_REQUESTS, merges.merge_request_fact
        ),
        _day_partitioned_step(
            t.STREET_SIGNALS,
            partial(street_signals, now=now),
            t.RAW_REQUESTS,
            partial(merges.merge_street_signals, now=now),
        ),
        _day_partitioned_step(
            t.CLEAN_ALERTS, clean_alerts, t.RAW_ALERTS, merges.merge_clean_alerts
        ),
        Step(t.CLEAN_CENSUS, demographics.clean_census, (t.RAW_CENSUS,)),
        Step(t.CLEAN_CROSSWALK, demographics.clean_crosswalk, (t.RAW_CROSSWALK,)),
        Step(
            t.NEIGHBORHOODS,
            demographics.neighborhood_demographics,
            (t.CLEAN_CENSUS, t.CLEAN_CROSSWALK),
        ),
        Step(t.DIM_BUILDING, marts.dim_building, requests),
        Step(t.DIM_REQUEST_TYPE, marts.dim_request_type, requests),
        Step(t.DIM_GEO, marts.dim_geo, requests),
        Step(t.REQUEST_VOLUME_DAILY, marts.request_volume_daily, requests),
        Step(t.INCIDENTS_BY_BOROUGH_DAY, marts.incidents_by_borough_day, incidents),
        Step(t.INCIDENTS_BY_HOUR, marts.incidents_by_hour, incidents),
        Step(t.OFFENSE_TOTALS, marts.offense_totals, incidents),
        Step(
            t.AREA_INDEX,
            _build_area_index,
            (t.STREET_SIGNALS, t.INCIDENT_FACT, t.CLEAN_ALERTS),
        ),
        Step(t.AREA_LABELS, area_index.area_labels, (t.AREA_INDEX,)),
        Step(t.RISK_FEATURES, _build_risk_features, (t.INCIDENT_FACT, t.NEIGHBORHOODS)),
        Step(
            t.RESOLUTION_FEATURES,
            lambda fact: resolution_features(fact, now.date()),
            requests,
        ),
    ]


def rebuild(
    warehouse: Warehouse,
    now: datetime,
    only: Collection[str] | None = None,
    raw: Mapping[str, DataFrame] | None = None,
    skip_after_failed_check: bool = False,
    incremental: bool = False,
) -> RebuildReport:
    """Build and validate all tables, or ``only`` the named ones and their missing dependencies.

    Raw tables are read from the warehouse unless provided in ``raw``. Each table is built as soon
    as its dependencies are written, then registered as a temp view of the same name. Failed checks
    are recorded in the audit tables, and block downstream tables only with
    ``skip_after_failed_check``. With ``incremental``, existing large tables are merged, not rebuilt.
    """
    if raw and incremental:
        raise ValueError("only loads into the warehouse's own raw tables can be merged")
    spark = warehouse.spark
    selected_steps = _select_steps(warehouse, get_build_steps(now), only)
    futures: dict[str, Future[_BuildResult | None]] = {}

    def read_input(table: Table) -> DataFrame:
        if table.name in futures:
            return futures[table.name].result().rows
        return raw[table.name] if raw and table.name in raw else warehouse.read(table)

    def blocks_downstream(upstream: _BuildResult | None) -> bool:
        return upstream is None or (
            skip_after_failed_check and not checks.all_checks_passed(upstream.profile)
        )

    def run_step(step: Step) -> _BuildResult | None:
        upstream_results = [
            futures[table.name].result()
            for table in step.reads
            if table.name in futures
        ]
        if any(map(blocks_downstream, upstream_results)):
            return None
        if incremental and step.merge and warehouse.has(step.table):
            step.merge(warehouse)
            df = warehouse.read(step.table)
        else:
            output_df = step.build(*map(read_input, step.reads))
            df = warehouse.publish(step.table, output_df, step.gathered)
        df.createOrReplaceTempView(step.table.name)
        return _BuildResult(df, checks.run_checks(step.table.name, df))

    with ThreadPoolExecutor(max_workers=max(len(selected_steps), 1)) as pool:
        for step in selected_steps:
            futures[step.table.name] = pool.submit(
                inheritable_thread_target(spark)(run_step), step
            )
    results = {name: future.result() for name, future in futures.items()}
    profiles = [result.profile for result in results.values() if result]

    report = RebuildReport(
        checks.write_audit_results(warehouse, profiles),
        failed=tuple(
            profile.table_name
            for profile in profiles
            if not checks.all_checks_passed(profile)
        ),
        skipped=tuple(name for name, result in results.items() if not result),
    )
    if report.failed:
        log.warning(
            "checks failed on %s; skipped %s",
            report.failed,
            report.skipped or "nothing",
        )
    return report


def with_build_time(index: DataFrame) -> DataFrame:
    """Add a ``built_at`` timestamp to the area index so consumers can check its freshness."""
    return index.withColumn("built_at", current_timestamp())


def _day_partitioned_step(
    table: Table,
    transform: Callable[..., DataFrame],
    raw_table: Table,
    merge: Callable[[Warehouse], object],
) -> Step:
    """Create a step that deduplicates and partitions by day in a single shuffle of full rows."""
    return Step(
        table, partial(transform, by_day=True), (raw_table,), merge, gathered=True
    )


def _select_steps(
    warehouse: Warehouse, all_steps: list[Step], only: Collection[str] | None
) -> list[Step]:
    if only is None:
        return all_steps
    required = set(only)
    if unknown := required - {step.table.name for step in all_steps}:
        raise ValueError(f"no such tables to build: {sorted(unknown)}")
    for step in reversed(all_steps):
        if step.table.name in required:
            required.update(
                table.name for table in step.reads if not warehouse.has(table)
            )
    return [step for step in all_steps if step.table.name in required]


def _build_area_index(
    signals: DataFrame, incidents: DataFrame, alerts: DataFrame
) -> DataFrame:
    index = area_index.area_index(
        filter_latest_days(signals, "signal_date", area_components.SIGNAL_DAYS),
        filter_latest_days(incidents, "complaint_date", area_components.INCIDENT_DAYS),
        filter_latest_days(alerts, "snapshot_date", 1),
    )
    return with_build_time(index)


def _build_risk_features(incidents: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    return risk_features(incidents, demographics.borough_demographics(neighborhoods))
