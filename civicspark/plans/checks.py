"""Run data quality checks on published tables and write the results to the audit tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from civicspark.operators import quality
from civicspark.operators.relational import create_literal_frame
from civicspark.session import run_concurrently
from civicspark.warehouse import Warehouse, tables


class FailedChecksError(RuntimeError):
    """Raised when data quality checks fail in a run configured to stop on failure."""

    def __init__(self, failed: Sequence[str]) -> None:
        super().__init__(f"data checks failed on {', '.join(failed)}")


def run_checks(name: str, rows: DataFrame) -> Row:
    """Return a table's profile, including the counts from all applicable checks."""
    return quality.profile_with_checks(name, rows).first()


def all_checks_passed(profile: Row) -> bool:
    """Return whether a profile has no duplicate keys and no nulls in required columns."""
    return not profile.duplicate_keys and not any(profile.null_rows.values())


def write_audit_results(warehouse: Warehouse, profiles: Sequence[Row]) -> DataFrame:
    """Overwrite the audit tables with one run's results and return the published profiles."""
    profiles_df = create_literal_frame(
        warehouse.spark, map(Row.asDict, profiles), quality.PROFILE_SCHEMA
    )
    published_df, _, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(tables.TABLE_PROFILES, profiles_df),
        lambda: warehouse.replace(
            tables.NOT_NULL_CHECKS, quality.get_not_null_results(profiles_df)
        ),
        lambda: warehouse.replace(
            tables.UNIQUE_CHECKS, quality.get_uniqueness_results(profiles_df)
        ),
    )
    return published_df


def check_published(warehouse: Warehouse) -> list[str]:
    """Audit every existing table that has checks defined and return the failing table names."""
    tables_to_check = [
        tables.BY_NAME[name] for name in quality.REQUIRED_COLUMNS | quality.UNIQUE_KEYS
    ]
    jobs = [
        partial(run_checks, t.name, warehouse.read(t))
        for t in tables_to_check
        if warehouse.has(t)
    ]
    profiles = run_concurrently(warehouse.spark, *jobs)
    write_audit_results(warehouse, profiles)
    return [
        profile.table_name for profile in profiles if not all_checks_passed(profile)
    ]
