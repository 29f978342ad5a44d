"""Prefix sums and lead values over a global ordering, without moving all rows to one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    get,
    lead,
    lit,
    pmod,
    split,
    when,
)

# Sentinel for null ids, so that they sort last.
MAX_ID = 2**63 - 1

MAX_BLOCKS = 2**20

# Blocks vary in size and are hash-partitioned, so use several per partition to reduce skew.
_BLOCKS_PER_PARTITION = 8


def block_count(spark: SparkSession) -> int:
    """Return the number of blocks needed to balance a table across the shuffle partitions."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(MAX_BLOCKS, _BLOCKS_PER_PARTITION * num_partitions)


class IdRanges:
    """Splits a DataFrame's ids into contiguous ranges, numbered from 0. Null ids sort last.

    Each range's lower bound is an id present in the data. At most ``MAX_BLOCKS`` bounds are
    sampled at random, and they only affect which task processes a row.
    """

    def __init__(self, df: DataFrame, name: str) -> None:
        self.place = coalesce(col(name).cast("long"), lit(MAX_ID))
        ids = df.select(self.place.alias("place"))
        num_rows, min_id = ids.select(count("*"), F.min("place")).first()
        fraction = min(1.0, block_count(df.sparkSession) / max(num_rows, 1))
        sampled_rows = ids.sample(fraction, seed=0).take(MAX_BLOCKS)
        starts = sorted({min_id or 0, *(row.place for row in sampled_rows)})
        self.count = len(starts)
        self._starts = split(lit(" ".join(map(str, starts))), " ").cast("array<bigint>")

    def number(self) -> Column:
        """Return the index of the range containing the row's id, using binary search."""
        steps = lit([2**bit for bit in reversed(range(self.count.bit_length()))])

        def advance(index: Column, step: Column) -> Column:
            can_advance = get(self._starts, index + step) <= self.place
            return when(can_advance, index + step).otherwise(index)

        return aggregate(steps, lit(0), advance)

    def begins(self, range_index: Column) -> Column:
        """Return whether the row's id is the lower bound of the given range."""
        return get(self._starts, range_index) == self.place


def with_next_value(df: DataFrame, id_col: str, value_col: str, name: str) -> DataFrame:
    """Add the next row's value in ascending id order, wrapping from the last row to the first.

    Ties on id are broken by value. Rows are shuffled once, by id range, and the first row of
    each range is replicated to the preceding range.
    """
    ranges = IdRanges(df, id_col)
    source_range = col("home")
    offsets = when(ranges.begins(source_range), lit([0, 1])).otherwise(lit([0]))
    replicated = df.withColumn("home", ranges.number()).select(
        "*", explode(offsets).alias("guest")
    )
    target_range = pmod(source_range - col("guest"), ranges.count)
    window = Window.partitionBy(target_range).orderBy("guest", ranges.place, value_col)
    with_lead = replicated.withColumn(name, lead(value_col).over(window))
    return with_lead.filter(col("guest") == 0).drop("home", "guest")


def with_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    block: Column,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group of non-null ``keys``.

    Rows are ordered by ``block``, then by ``order_by``. Each block is summed independently and
    only the block totals are combined, so skewed keys are not a bottleneck.
    """
    block_keys = [*keys, "block"]
    with_block = df.withColumn("block", block)
    block_totals = with_block.groupBy(*block_keys).agg(F.sum(value).alias("total"))
    block_offset = _exclusive_prefix_sum(col("total"), keys, ["block"]).alias(
        "earlier_blocks"
    )
    return (
        with_block.withColumn(name, _exclusive_prefix_sum(value, block_keys, order_by))
        .join(block_totals.select(*block_keys, block_offset), block_keys)
        .select(*df.columns, (col("earlier_blocks") + col(name)).alias(name))
    )


def _exclusive_prefix_sum(
    value: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - value
