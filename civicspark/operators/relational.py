"""Generic DataFrame transformations shared across subject areas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    desc,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    to_date,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicspark.functions.casts import cast_lossless
from civicspark.session import materialize

# Number of low bits in ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_BITS = 33

# A key with more rows than this is hot. Only the most frequent are tracked, to keep the list small.
HOT_KEY_COPIES = 10_000
_MOST_HOT_KEYS = 10_000


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly.

    Missing columns and values that can't be cast losslessly become null; extra columns are dropped.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *[
            (
                cast_lossless(
                    quoted_col(f.name), source_types[f.name], f.dataType
                ).alias(f.name)
                if f.name in source_types
                else lit(None).cast(f.dataType).alias(f.name)
            )
            for f in schema
        ]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def create_literal_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, including null keys, by ``order_by`` descending with nulls last.

    Spark applies the one-row limit both before and after the shuffle, so each task shuffles only
    one row for a skewed key. Sorting by hash first avoids byte-by-byte comparison of IDs that
    share long prefixes.
    """
    sort_cols = [desc(name) for name in dict.fromkeys(order_by) if name not in keys]
    window_spec = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*sort_cols)
    ranked = df.withColumn("copy_no", F.row_number().over(window_spec))
    return ranked.where(col("copy_no") == 1).drop("copy_no")


def deduplicate_and_partition_by_day(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], day_of: str
) -> DataFrame:
    """Deduplicate like ``deduplicate_by_key`` and partition by the date of ``day_of``.

    ``day_of`` must be one of the ``order_by`` columns. Full rows are shuffled only once: range
    partitioning by date and key serves both deduplication and the date-partitioned write.
    Duplicates on different dates aren't compared in that step, so an eager pass over the keys and
    timestamps finds the dates on which each key is superseded. Each such date gets a tombstone
    row that outranks the key's records there.
    """
    with_date = df.withColumn("copy_day", to_date(day_of))
    order_prefix = [
        name for name in get_column_prefix(order_by, [day_of])[:-1] if name not in keys
    ]
    key_stats = with_date.groupBy(*keys).agg(
        count("*").alias("copies"),
        F.max(struct(*order_prefix, "copy_day")).alias("best"),
        collect_set(struct("copy_day")).alias("days"),
    )
    is_hot = col("copies") > HOT_KEY_COPIES
    duplicate_keys = materialize(key_stats.where((size("days") > 1) | is_hot))
    tombstones = (
        duplicate_keys.select(*keys, "best", inline("days"))
        .where(~col("copy_day").eqNullSafe(col("best.copy_day")))
        .select(*keys, "copy_day", lit(True).alias("is_beaten"))
    )
    hot_keys = (
        duplicate_keys.where(is_hot)
        .orderBy(desc("copies"), *keys)
        .limit(_MOST_HOT_KEYS)
    )
    candidates = union_by_name(
        [_deduplicate_hot_keys(with_date, hot_keys.select(*keys), order_by), tombstones]
    )
    partitioned = candidates.repartitionByRange(
        _range_partition_count(df), "copy_day", *keys
    )
    deduplicated = deduplicate_by_key(
        partitioned, ["copy_day", *keys], ["is_beaten", *order_by]
    )
    return deduplicated.where(isnull("is_beaten")).select(*df.columns)


def _range_partition_count(df: DataFrame) -> int:
    """Return twice the shuffle partition count, as each range is sorted by key and again on write.

    The result is clamped to 1-4 times the input partition count so that it scales with input size.
    """
    input_partitions = max(df.rdd.getNumPartitions(), 1)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(2 * shuffle_partitions, input_partitions), 4 * input_partitions)


def _deduplicate_hot_keys(
    df: DataFrame, hot: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate only the ``hot`` keys, whose rows would otherwise skew a partition."""
    if hot.isEmpty():
        return df
    hot_keys = broadcast(hot.toDF(*[f"hot_{key}" for key in hot.columns]))
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(f"hot_{key}")) for key in hot.columns)
    )
    deduplicated = deduplicate_by_key(
        df.join(hot_keys, join_condition, "left_semi"), hot.columns, order_by
    )
    return df.join(hot_keys, join_condition, "left_anti").union(deduplicated)


def get_column_prefix(names: Sequence[str], required_cols: Iterable[str]) -> list[str]:
    """Return the shortest prefix of ``names`` that contains all ``required_cols``.

    When deduplication compares columns from left to right, later columns can't change the selected
    row's values in the required columns. Pruning them avoids reading, sorting and shuffling
    unneeded data.
    """
    return list(
        names[: max((names.index(name) + 1 for name in required_cols), default=0)]
    )


def diff_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return changed keys with ``old`` and ``new`` row structs (or null). Expects unique keys."""
    before = old.select(col(key).alias("old_key"), struct(*new.columns).alias("old"))
    after = new.select(col(key).alias("new_key"), struct(*new.columns).alias("new"))
    return (
        before.join(after, col("old_key").eqNullSafe(col("new_key")), "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select(coalesce("old_key", "new_key").alias(key), "old", "new")
    )


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int | None = None,
    name: str = "rank",
) -> DataFrame:
    """Sort the rows and prepend a 1-based row number column.

    With a limit, each task emits only its top rows. Without one, rows are sorted eagerly and
    numbered within each range partition, so only the partition sizes go through a single task.
    """
    ordered = df.orderBy(*order_by)
    if limit is not None:
        row_number = F.row_number().over(Window.orderBy(*order_by))
        return ordered.limit(limit).select(row_number.cast("long").alias(name), "*")

    row_id = monotonically_increasing_id().alias("serial")
    indexed = materialize(ordered.select(row_id, struct("*").alias("row")))
    indexed = indexed.withColumn("range", shiftright("serial", _ROW_BITS))
    offset = F.sum("size").over(Window.orderBy("range")) - col("size")
    partition_offsets = count_by(indexed, ["range"], "size").select(
        "range", offset.alias("earlier")
    )
    row_number = col("earlier") + col("serial") % 2**_ROW_BITS + 1
    return (
        indexed.join(partition_offsets, "range")
        .select(row_number.alias(name), "row.*")
        .orderBy(name)
    )


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(name, row_number).where(col(name) <= limit)
    return top_rows.withColumn(name, col(name).cast("long"))


def over_global_window(aggregate: Column) -> Column:
    """Evaluate an aggregate over an unpartitioned window, repeating the result on every row.

    This moves all rows to a single partition. Use it only for summaries whose size depends on the
    number of dates and boroughs rather than the number of events.
    """
    return aggregate.over(Window.partitionBy())


def count_by(df: DataFrame, keys: Sequence[Column | str], name: str) -> DataFrame:
    """Count rows grouped by ``keys``, including groups with null keys."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def filter_latest_days(
    df: DataFrame, day: str, length: int, not_after: date = date.max
) -> DataFrame:
    """Filter to the ``length`` days ending on the latest date in ``df``, capped at ``not_after``.

    The bound is a scalar subquery, which Spark turns into a partition filter on a stored table.
    """
    end_date = least(F.max(day), lit(not_after))
    exclusive_start = df.select(date_sub(end_date, length)).scalar()
    return df.where((col(day) > exclusive_start) & (col(day) <= not_after))


def filter_by_borough(df: DataFrame, borough: str | None) -> DataFrame:
    """Filter by the trimmed, uppercased ``borough``; return all rows if it is blank or None."""
    normalized = (borough or "").strip().upper()
    return df.where(col("borough") == normalized) if normalized else df


def require_between(name: str, value: int, low: int, high: int) -> None:
    """Raise ``ValueError`` if a report parameter is outside the inclusive range."""
    if not low <= value <= high:
        raise ValueError(f"{name} must be from {low} to {high}, not {value}")
