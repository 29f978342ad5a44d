"""Write decoded documents to a Parquet landing zone before loading them into tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from civicspark.sources.outcomes import ERROR_OUTCOMES, OUTCOME, RECORD
from civicspark.warehouse.store import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingResult:
    """Landed entries, with counts of records and of documents that failed to decode."""

    path: str
    entries: DataFrame
    row_count: int
    fault_count: int

    @property
    def records(self) -> DataFrame:
        """The decoded records."""
        return self.entries.filter(col(OUTCOME) == RECORD).drop(OUTCOME)

    @property
    def faults(self) -> DataFrame:
        """One entry for each unreadable or invalid document."""
        return self.entries.filter(col(OUTCOME).isin(*ERROR_OUTCOMES))


def write_to_landing(
    warehouse: Warehouse,
    name: str,
    entries: DataFrame,
    partition_columns: Mapping[str, Column],
) -> LandingResult:
    """Write a decoder's entries to ``landing/<name>``, overwriting any earlier run of that name.

    Entries are partitioned by outcome, and records also by ``partition_columns``. There is no
    shuffle: each task writes the rows it decoded.
    """
    path = f"{warehouse.root}/landing/{name}"
    is_record = col(OUTCOME) == RECORD
    output_df = entries.withColumns(
        {key: when(is_record, value) for key, value in partition_columns.items()}
    )
    writer = output_df.write.partitionBy(OUTCOME, *partition_columns).option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").parquet(path)

    landed = (
        warehouse.spark.read.schema(output_df.schema)
        .parquet(path)
        .select(*entries.columns)
    )
    counts = landed.select(
        count_if(is_record), count_if(col(OUTCOME).isin(*ERROR_OUTCOMES))
    )
    result = LandingResult(path, landed, *counts.first())
    log.info("landed %d rows in %s", result.row_count, path)
    if result.fault_count:
        log.warning(
            "%d documents couldn't be decoded; see %s", result.fault_count, path
        )
    return result
