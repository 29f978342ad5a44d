"""Near-duplicate detection using 64-bit SimHash and a join on single-wildcard variants.

Fingerprints are split into ``d // 2 + 1`` segments, so any pair within Hamming distance ``d`` has
a segment that differs in at most one bit. That segment matches either exactly or once that bit is
replaced by a wildcard. An equi-join on these variants therefore finds every near-duplicate pair,
with far fewer false positives than exact matching on ``d + 1`` shorter segments.

Fingerprints are deduplicated before the search. Those that share a segment are shuffled in chunks
of bounded size, and each pair of chunks emits only enough edges to connect its near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from civicspark.llm.components import connected_components, spanning_edges
from civicspark.llm.texts import document_key, iter_values, iter_arrays, sanitize_text
from civicspark.operators.lookups import broadcast_if_small
from civicspark.operators.relational import require_between
from civicspark.session import materialize

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CHUNK_SIZE = 256

# The most shingles a 16-bit counter can sum without overflowing.
_SHINGLES_PER_SLICE = 2**16 - 1
_EDGES_PER_BATCH = 2**19


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in more than half of the full text's XXH64 shingle hashes.

    Only A to Z are lowercased, and every occurrence of a word shingle counts. A text with fewer
    than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    require_between("shingle_words", shingle_words, 1, 1000)

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(data, shingle_words) for data in iter_values(texts)
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    return fingerprint(sanitize_text(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    ``component_id`` is the smallest id in the row's connected component of near-duplicates, and is
    null only if all of those ids are null. Texts with no words are duplicates of each other.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    members = _assign_components(fingerprints, "doc_id", max_distance)
    component_ids = materialize(
        members.groupBy("root").agg(F.min("least").alias("component_id"))
    )
    groups = members.join(component_ids, "root").select("fingerprint", "component_id")
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group, preserving all columns."""
    key = document_key().alias("key")
    fingerprints = materialize(
        docs.select(key, simhash("text", shingle_words).alias("fingerprint"))
    )
    members = _assign_components(fingerprints, "key", max_distance)
    canonical_keys = members.groupBy("root").agg(F.min("least").alias("key"))
    rows = docs.select(key, struct("*").alias("row"))
    # Duplicate rows are also pruned before the shuffle, and the join then reuses that shuffle.
    dedup_window = Window.partitionBy("key").orderBy(
        xxhash64(col("row").cast("string"))
    )
    distinct = rows.withColumn("copy", row_number().over(dedup_window)).filter(
        col("copy") == 1
    )
    return distinct.join(canonical_keys, "key", "left_semi").select("row.*")


def near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return edges (``node``, smaller ``root``) with the same connectivity as all near-duplicate pairs.

    ``fingerprints`` must be materialized and have one row per ``fingerprint``.
    """
    require_between("max_distance", max_distance, 0, 63)
    chunks = materialize(
        _chunk_by_segment(fingerprints, max_distance // 2 + 1, chunk_size)
    )
    zeros = _wildcard_variants(chunks, 0).alias("zeros")
    ones = _wildcard_variants(chunks, 1).alias("ones")
    first = col("zeros.members")
    second = col("ones.members")

    def has_near_duplicate(a: Column) -> Column:
        return exists(
            second, lambda b: bit_count(a.bitwiseXOR(b)).between(1, max_distance)
        )

    is_canonical_pair = (col("wildcard") >= 0) | (col("zeros.part") <= col("ones.part"))
    return (
        zeros.join(ones, ["wildcard", "variant"])
        .filter(is_canonical_pair & exists(first, has_near_duplicate))
        .select(first.alias("first"), second.alias("second"))
        .mapInArrow(
            partial(_verify_candidates, max_distance), "node bigint, root bigint"
        )
    )


def _fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_SLICE):
        hash_bytes = hashes[start : start + _SHINGLES_PER_SLICE].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes, bitorder="little")
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def _assign_components(
    fingerprints: DataFrame, order_col: str, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint``, its ``least`` ``order_col`` value and its component ``root``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(order_col).alias("least"))
    )
    roots = connected_components(near_duplicate_edges(distinct, max_distance))
    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _chunk_by_segment(
    fingerprints: DataFrame, num_segments: int, chunk_size: int
) -> DataFrame:
    """Group fingerprints by each segment's ``value``, salting skewed values into several chunks."""
    bounds = [64 * i // num_segments for i in range(num_segments + 1)]

    def extract_segment(low: int, high: int) -> Column:
        mask = shiftleft(
            shiftrightunsigned(lit(-1).cast("long"), 64 - (high - low)), low
        )
        value = col("fingerprint").bitwiseAND(mask)
        return struct(
            lit(low).alias("low"), lit(high).alias("high"), value.alias("value")
        )

    keys = ["low", "high", "value"]
    segments = fingerprints.select(
        "fingerprint", inline(array(*map(extract_segment, bounds, bounds[1:])))
    )
    chunk_counts = segments.groupBy(*keys).agg(
        ceil(count("*") / chunk_size).alias("parts")
    )
    skewed_keys = broadcast_if_small(materialize(chunk_counts.filter(col("parts") > 1)))
    salt = pmod(xxhash64("fingerprint"), coalesce("parts", lit(1))).alias("part")
    grouped = segments.join(skewed_keys, keys, "left").groupBy(*keys, salt)
    return grouped.agg(collect_list("fingerprint").alias("members"))


def _wildcard_variants(chunks: DataFrame, masked_bit: int) -> DataFrame:
    """Explode each chunk into one wildcard variant per bit equal to ``masked_bit``, plus its exact value.

    Masking zeros on one side of the join and ones on the other makes values that differ by one bit
    match exactly once. A negative wildcard masks nothing and only identifies the segment.
    """
    value = col("value")
    low = col("low")
    wildcard = col("wildcard")
    wildcards = array_append(sequence(low, col("high") - 1), -1 - low)
    mask = when(wildcard >= 0, expr("shiftleft(1L, wildcard)")).otherwise(0)
    return (
        chunks.withColumn("wildcard", explode(wildcards))
        .filter(value.bitwiseAND(mask) == (mask if masked_bit else 0))
        .select("wildcard", value.bitwiseOR(mask).alias("variant"), "part", "members")
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_spanning_edge_batch(pairs: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(spanning_edges(*np.hstack(pairs))), ["node", "root"]
        )

    pairs, num_buffered = [], 0
    for batch in batches:
        for first, second in zip(
            iter_arrays(batch["first"]), iter_arrays(batch["second"])
        ):
            distances = np.bitwise_count((first[:, None] ^ second).view(np.uint64))
            rows, columns = np.nonzero(distances <= max_distance)
            pairs.append(np.array([first[rows], second[columns]]))
            num_buffered += len(rows)
            if num_buffered >= _EDGES_PER_BATCH:
                yield to_spanning_edge_batch(pairs)
                pairs, num_buffered = [], 0
    if pairs:
        yield to_spanning_edge_batch(pairs)
