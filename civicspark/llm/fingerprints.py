"""Homomorphic multiset fingerprints of documents, using only built-in Spark functions.

Each paragraph is hashed to a vector of ``LANES`` small integers, and a fingerprint is the sum of
these vectors modulo 2**16 (based on the lattice hash of Bellare and Micciancio, 1997). The sum is
order-independent, so texts with the same paragraphs have the same fingerprint. It can also be
updated incrementally by adding or subtracting the vectors of the paragraphs that changed.

A paragraph is a non-empty line, and every occurrence counts. The fingerprint of a null or empty
text is all zeros. Fingerprints detect accidental changes; they are not sized to resist collision
attacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    lower,
    lpad,
    sha2,
    shiftright,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

LANES = 128
MODULUS = 2**16

_BITS_PER_TERM = 4


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of a text as an array of ``LANES`` integers."""
    return add_paragraphs(array_repeat(lit(0), LANES), text)


def add_paragraphs(state: Column | str, text: Column | str) -> Column:
    """Add the paragraphs of ``text`` to an existing fingerprint."""
    return _accumulate(state, text, 1)


def remove_paragraphs(state: Column | str, text: Column | str) -> Column:
    """Remove the paragraphs of ``text`` from an existing fingerprint."""
    return _accumulate(state, text, -1)


def replace_suffix(
    state: Column | str, prefix: Column, old: Column, new: Column
) -> Column:
    """Update a fingerprint from ``prefix + old`` to ``prefix + new``, hashing only what changes."""
    last_line = substring_index(prefix, "\n", -1)
    return add_paragraphs(
        remove_paragraphs(state, concat(last_line, old)), concat(last_line, new)
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs two texts share, from 0 to 1, given their fingerprints.

    The result is 1 only for equal fingerprints. Hash terms have zero mean, so unrelated paragraphs
    cancel out in a dot product and shared ones add up. The error is about ``LANES ** -0.5``, unless
    a paragraph repeats thousands of times and the sums wrap around.
    """

    def add_lane(acc: Column, lane: Column) -> Column:
        a, b = lane["a"], lane["b"]
        return _pair(acc["a"] + 2 * a * b, acc["b"] + a * a + b * b)

    def to_similarity(acc: Column) -> Column:
        return greatest(lit(0.0), coalesce(try_divide(acc["a"], acc["b"]), lit(1.0)))

    lanes = zip_with(left, right, lambda a, b: _pair(_signed(a), _signed(b)))
    return aggregate(lanes, _pair(lit(0), lit(0)), add_lane, to_similarity)


def as_hex(state: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string with four digits per lane."""
    return lower(
        array_join(transform(state, lambda lane: lpad(F.hex(lane), 4, "0")), "")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, without a shuffle."""
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def fingerprint_groups(docs: DataFrame, key: str) -> DataFrame:
    """Group by ``key`` and compute one ``fingerprint`` over all paragraphs in each group.

    Use this to compare two copies of a corpus regardless of row order or file layout.
    """
    fingerprints = docs.select(
        col(key).alias("key"), fingerprint("text").alias("lanes")
    )
    lane_sums = [
        (F.sum(col("lanes")[lane]) % MODULUS).cast("int") for lane in range(LANES)
    ]
    return fingerprints.groupBy("key").agg(array(*lane_sums).alias("fingerprint"))


def _accumulate(state: Column | str, text: Column | str, sign: int) -> Column:
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_paragraph(acc: Column, digest: Column) -> Column:
        def add_term(total: Column, lane: Column) -> Column:
            term = 2 * shiftright(xxhash64(lane, digest), 64 - _BITS_PER_TERM) + 1
            return (total + sign * term).bitwiseAND(MODULUS - 1).cast("int")

        return transform(acc, add_term)

    return aggregate(digests, state, add_paragraph)


def _signed(lane: Column) -> Column:
    return when(lane < MODULUS // 2, lane).otherwise(lane - MODULUS)


def _pair(a: Column, b: Column) -> Column:
    return struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
