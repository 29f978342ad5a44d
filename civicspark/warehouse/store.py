"""Read and write tables under one root directory, on any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterable
from copy import copy
from datetime import date, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from civicspark import schemas
from civicspark.days import DayRange
from civicspark.folders import Folders
from civicspark.functions.times import timestamp_literal
from civicspark.operators.relational import create_literal_frame
from civicspark.session import configure, scratch_folder
from civicspark.warehouse import tables
from civicspark.warehouse.tables import Table

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Table versions alternate between these two subdirectories.
_SLOTS = ("a", "b")

# Enough shuffle partitions for most days to hash to their own partition.
_DAY_SHUFFLE_PARTITIONS = 512

_CLOCK = Table("time", "clock", schemas.columns(now=schemas.TIMESTAMP))


def rebalance_by_day(df: DataFrame, day_column: str) -> DataFrame:
    """Rebalance rows before writing so each day partition gets a few well-sized files.

    Unlike a repartition, a rebalance coalesces small days into one task and splits a skewed day
    across as many tasks as needed.
    """
    return df.hint("rebalance", _DAY_SHUFFLE_PARTITIONS, day_column)


class MissingTableError(LookupError):
    """Raised when a table has no committed version."""


class Warehouse:
    """Plain Parquet tables, each in a library-managed directory under ``root``.

    All writes use Spark's own writers and replace at most one table or some of its partitions, so
    they are idempotent, except for ``append``. A table should have one writer at a time.

    A full overwrite goes to the inactive subdirectory and is then committed with a version marker.
    Readers see the previous version until the commit, including when the write fails before it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self._folders = Folders(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def path(self, table: Table) -> str:
        """Return the directory of the table's current version."""
        version = self._version(table)
        if version < 0:
            raise MissingTableError(f"no table {table.name} in {self.root}")
        return self._slot(table, version)

    def has(self, table: Table) -> bool:
        """Return whether the table has a committed version."""
        return self._version(table) >= 0

    def notes(self, table: Table) -> Warehouse:
        """Return the table's metadata store, which is hidden from readers and reset by a new version."""
        metadata_store = copy(self)
        metadata_store.root = f"{self.path(table)}/_notes"
        return metadata_store

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns, or all columns if it has no declared schema."""
        df = self.scan(table)
        return df.select(*table.schema.names) if table.schema else df

    def scan(
        self, table: Table, days: Iterable[date | None] | None = None
    ) -> DataFrame:
        """Read all stored columns, including any derived partition column.

        If ``days`` is given, other partitions are neither listed nor read.
        """
        path = self.path(table)
        input_paths = [path] if days is None else self._day_folders(table, days)
        reader = self.spark.read.option("basePath", path)
        if table.schema:
            reader = reader.schema(table.stored_schema)
        df = reader.parquet(*input_paths) if input_paths else self._no_rows(table)
        if table.as_of and self.notes(table).has(_CLOCK):
            return table.as_of(df, self.notes(table).read(_CLOCK).scalar())
        return df

    def set_clock(self, table: Table, now: datetime) -> None:
        """Set the as-of timestamp for reads of a time-dependent table, without rewriting its rows."""
        clock_df = self.spark.range(1, numPartitions=1).select(
            timestamp_literal(now).alias("now")
        )
        self.notes(table).replace(_CLOCK, clock_df)

    def latest_day(self, table: Table) -> date | None:
        """Return the latest non-empty day, using partition directory names to avoid a full scan."""
        names = self._folders.names_in(self.path(table))
        partition_values = {name.partition("=")[2] for name in names} - {
            "",
            _NULL_PARTITION,
        }
        days_descending = sorted(
            map(date.fromisoformat, partition_values), reverse=True
        )
        return next(
            (day for day in days_descending if not self.scan(table, [day]).isEmpty()),
            None,
        )

    def scan_latest(self, table: Table, num_days: int) -> DataFrame:
        """Scan the ``num_days`` days ending on the table's latest day."""
        last_day = self.latest_day(table)
        return self.scan(table, DayRange.ending(last_day, num_days) if last_day else ())

    def create(self, table: Table) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.has(table):
            self.clear(table)

    def replace(self, table: Table, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the table. Set ``gathered`` to skip the shuffle if ``df`` is partitioned by day."""
        version = self._version(table) + 1
        self._writer(table, df, gathered).mode("overwrite").parquet(
            self._slot(table, version)
        )
        self._folders.mark(f"{self._slot(table, version)}/_version/{version}")

    def publish(self, table: Table, df: DataFrame, gathered: bool = False) -> DataFrame:
        """Overwrite the table and read it back for downstream use."""
        self.replace(table, df, gathered)
        if table.schema:
            return self.read(table)
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def clear(self, table: Table) -> None:
        """Truncate the table by writing an empty version."""
        self.replace(table, self._no_rows(table))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, creating the table if needed. This is the only write that isn't idempotent."""
        if self.has(table):
            self._writer(table, df).mode("append").parquet(self.path(table))
        else:
            self.replace(table, df)

    def adopt(self, table: Table, staging_path: str) -> None:
        """Move files staged in the table's layout into the table. Each file can be moved only once."""
        self.create(table)
        path = self.path(table)
        for file in self._folders.matching(
            staging_path, "*=*/part-*" if table.day else "part-*"
        ):
            self._folders.hand_over(f"{staging_path}/{file}", f"{path}/{file}")

    def replace_days(
        self, table: Table, df: DataFrame, emptied: Iterable[date | None] = ()
    ) -> None:
        """Overwrite the day partitions present in ``df`` and truncate those listed in ``emptied``.

        All other partitions are left untouched. The table is created if it doesn't exist.
        """
        self.create(table)
        writer = self._writer(table, df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path(table))
        # Dynamic overwrite only replaces partitions that have rows, so truncate with an empty file.
        for partition_path in self._day_folders(table, emptied):
            self._no_rows(table).drop(table.day).write.mode("overwrite").parquet(
                partition_path
            )

    def create_views(self) -> list[str]:
        """Register each existing table as a temporary view and return the view names."""
        existing_tables = [
            table for table in tables.BY_NAME.values() if self.has(table)
        ]
        for table in existing_tables:
            self.read(table).createOrReplaceTempView(table.name)
        return [table.name for table in existing_tables]

    def _writer(
        self, table: Table, df: DataFrame, gathered: bool = False
    ) -> DataFrameWriter:
        df = table.shape(df)
        partition_columns = [table.day] if table.day else []
        sort_columns = [*partition_columns, *table.cluster]
        if sort_columns and not gathered:
            df = (
                rebalance_by_day(df, table.day)
                if table.day
                else df.hint("rebalance", sort_columns[0])
            )
        if sort_columns:
            df = df.sortWithinPartitions(*sort_columns)
        return df.write.partitionBy(*partition_columns).option(
            "partitionOverwriteMode", "static"
        )

    def _version(self, table: Table) -> int:
        markers = self._folders.matching(
            f"{self.root}/{table.layer}/{table.name}", "*/_version/*"
        )
        return max((int(marker.rpartition("/")[2]) for marker in markers), default=-1)

    def _slot(self, table: Table, version: int) -> str:
        return f"{self.root}/{table.layer}/{table.name}/{_SLOTS[version % len(_SLOTS)]}"

    def _no_rows(self, table: Table) -> DataFrame:
        return create_literal_frame(self.spark, [], table.stored_schema)

    def _day_folders(self, table: Table, days: Iterable[date | None]) -> list[str]:
        path = self.path(table)
        partition_paths = {
            f"{path}/{table.day}={_NULL_PARTITION if day is None else day}"
            for day in days
        }
        return sorted(filter(self._folders.exists, partition_paths))
