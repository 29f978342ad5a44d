"""Join helpers that size-check a usually small but unbounded lookup before broadcasting it."""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    isnull,
    lit,
    octet_length,
    substring,
    zeroifnull,
)

from civicspark.functions.numbers import total

BROADCAST_BYTES = 64 * 2**20

# Estimated hash table overhead per value, excluding string contents.
_BYTES_PER_VALUE = 32

_PREFIX_LENGTHS = range(13)
_MAX_RANGES = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is at most ``BROADCAST_BYTES``.

    Expects a stored or materialized DataFrame with a flat schema. Larger inputs fall back to a
    shuffle join, where adaptive query execution handles skewed keys.
    """
    size_bytes = df.select(_size_in_bytes(df)).first()[0]
    return broadcast(df) if size_bytes <= BROADCAST_BYTES else df


class KeySet:
    """String keys from a stored or materialized DataFrame, used to filter other DataFrames.

    Small key sets are broadcast to avoid shuffling the filtered DataFrame. Larger sets fall back
    to a shuffle join. Key matching is null-safe.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        self._listed = df.select(col(key).alias("wanted_key"))
        cardinality_exprs = [
            approx_count_distinct(_key_prefix(length), 0.1)
            for length in _PREFIX_LENGTHS
        ]
        size_bytes, *prefix_counts = self._listed.select(
            _size_in_bytes(self._listed), *cardinality_exprs
        ).first()
        self._prefix_length = max(
            n for n, c in zip(_PREFIX_LENGTHS, prefix_counts) if c <= _MAX_RANGES
        )
        self._keys = (
            broadcast(self._listed) if size_bytes <= BROADCAST_BYTES else self._listed
        )

    @cached_property
    def ranges(self) -> list[tuple[str, str]]:
        """Up to a few dozen (min, max) ranges covering all non-null keys, one per key prefix.

        Sources assign IDs sequentially, so these ranges let a scan skip old files using their
        statistics. An old outlier ID widens only its own range.
        """
        by_prefix = self._listed.dropna().groupBy(_key_prefix(self._prefix_length))
        return [
            row[1:]
            for row in by_prefix.agg(F.min("wanted_key"), F.max("wanted_key")).collect()
        ]

    def rows_of(self, df: DataFrame, key: str, pruned: bool = True) -> DataFrame:
        """Return rows whose key is in the set. ``pruned`` does not help with scattered keys."""
        if pruned:
            range_filters = (col(key).between(*bounds) for bounds in self.ranges)
            df = df.filter(reduce(or_, range_filters, isnull(key)))
        return self._join(df, key, "left_semi")

    def rows_not_of(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key is not in the set."""
        return self._join(df, key, "left_anti")

    def _join(self, df: DataFrame, key: str, how: str) -> DataFrame:
        return df.join(self._keys, col(key).eqNullSafe(col("wanted_key")), how)


def _key_prefix(length: int) -> Column:
    return substring("wanted_key", 1, length)


def _size_in_bytes(df: DataFrame) -> Column:
    string_sizes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    return total(
        sum(string_sizes, lit(_BYTES_PER_VALUE * len(df.columns)).cast("long"))
    )
