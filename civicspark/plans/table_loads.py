"""Load the full-refresh tables: census tracts, the crosswalk and building attributes."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from civicspark.sources.census import decode_census_responses
from civicspark.sources.csv_files import infer_schema, cast_to_schema
from civicspark.sources.json_pages import decode_crosswalk_pages
from civicspark.sources.outcomes import ERROR_OUTCOMES, OUTCOME, RECORD
from civicspark.warehouse import Table, Warehouse, tables
from civicspark.warehouse.landing import write_to_landing

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VintageReport:
    """Validation results per vintage, and the loaded vintage, if any, with its row count."""

    vintages: DataFrame
    loaded: int | None = None
    row_count: int = 0


def load_census(
    warehouse: Warehouse, responses: DataFrame, vintage: int | None = None
) -> VintageReport:
    """Overwrite the census with the latest fully valid vintage, or ``vintage`` if given."""
    entries = decode_census_responses(_filter_by_vintage(responses, vintage))
    return _load_latest_vintage(
        warehouse, entries, tables.RAW_CENSUS, tables.CENSUS_VINTAGES
    )


def load_crosswalk(
    warehouse: Warehouse, responses: DataFrame, vintage: int | None = None
) -> VintageReport:
    """Overwrite the crosswalk with the latest fully readable vintage, or ``vintage`` if given."""
    entries = decode_crosswalk_pages(_filter_by_vintage(responses, vintage))
    return _load_latest_vintage(
        warehouse, entries, tables.RAW_CROSSWALK, tables.CROSSWALK_VINTAGES
    )


def convert_buildings(
    warehouse: Warehouse, records: DataFrame, keep_text: Collection[str] = ()
) -> int:
    """Write string-typed CSV records as one table with inferred types and return the row count.

    Columns in ``keep_text`` always remain strings. If no file has even a header, nothing is
    written and the table is left unchanged.
    """
    if not records.columns:
        log.warning("found no building attributes to convert")
        return 0
    typed_df = cast_to_schema(records, infer_schema(records, keep_text))
    row_count = warehouse.publish(tables.BUILDINGS, typed_df).count()
    log.info("buildings: %d rows in %d columns", row_count, len(records.columns))
    return row_count


def _filter_by_vintage(responses: DataFrame, vintage: int | None) -> DataFrame:
    return responses if vintage is None else responses.filter(col("vintage") == vintage)


def _load_latest_vintage(
    warehouse: Warehouse, entries: DataFrame, table: Table, audit_table: Table
) -> VintageReport:
    error_count = count_if(col(OUTCOME).isin(*ERROR_OUTCOMES))
    validation_results = entries.groupBy("vintage").agg(
        count_if(col(OUTCOME) == RECORD).alias("row_count"),
        error_count.alias("faulty_documents"),
        (error_count > 0).alias("is_refused"),
    )
    vintages = warehouse.publish(audit_table, validation_results)
    is_valid = ~col("is_refused")
    latest, rejected_count = vintages.select(
        F.max(when(is_valid, struct("vintage", "row_count"))), count_if("is_refused")
    ).first()
    if rejected_count:
        log.warning(
            "refused %d vintages of %s; see %s",
            rejected_count,
            table.name,
            warehouse.path(audit_table),
        )
    if latest is None:
        return VintageReport(vintages)

    valid_entries = entries.join(vintages.filter(is_valid), "vintage", "left_semi")
    landing = write_to_landing(
        warehouse,
        table.name.removeprefix("raw_"),
        valid_entries,
        {"year": col("vintage")},
    )
    warehouse.replace(table, landing.records.filter(col("vintage") == latest.vintage))
    log.info("%s: %d rows of vintage %d", table.name, latest.row_count, latest.vintage)
    return VintageReport(vintages, latest.vintage, latest.row_count)
