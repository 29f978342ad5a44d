"""Deduplicate lines and passages across the corpus by grouping the digests of normalised units.

A unit is a sequence of words, compared ignoring ASCII case and whitespace between words. Its
first occurrence, ordered by ``doc_id`` and then position, is kept. All others are removed.

Every non-blank line is a unit. Line matching misses passages that were pasted mid-line or wrapped
differently, so overlapping word n-grams are units too. Their start positions are content-defined
(mod-minimizers; Groot Koerkamp and Pibiri, 2024), which samples about one n-gram in nine while
still selecting the same ones from every copy of a passage.

Very short lines can match by chance, so their corpus frequency decides if they are duplicates.
Full texts are also compared, so that a duplicate document leaves no short lines behind.

Digests are 64-bit. With a trillion distinct units, about one in twenty million has a collision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from civicspark.llm.texts import (
    document_key,
    iter_values,
    ngram_hashes,
    duplicate_mask,
    slices_by_size,
    sanitize_text,
    word_hashes,
)
from civicspark.session import materialize

_UNIT_SCHEMA = "digest bigint, place bigint, variant int, start int, end int, needed int, again boolean"
_CLEANED_SCHEMA = "text string, removed array<struct<start: bigint, end: bigint, first_doc_id: bigint>>"
_BYTES_PER_SLICE = 2**21


@dataclass(frozen=True)
class DedupConfig:
    """Word-count thresholds for line and passage deduplication.

    A line's duplicates are removed if they total at least ``repeated_words`` words. By default, a
    one-word line must occur four times, a two-word line three times, and any longer line twice.
    The same rule applies to full texts, whose start and end count as one word each, so by default
    every duplicate text is removed.
    Any duplicate passage of at least ``passage_words`` words is detected and removed, except for at
    most ``passage_words - run_words`` words at either end. If the two are equal, every n-gram of
    ``run_words`` words is hashed.
    """

    repeated_words: int = 3
    passage_words: int = 50
    run_words: int = 40

    def __post_init__(self) -> None:
        if (
            self.repeated_words < 1
            or not self.run_words <= self.passage_words < 2 * self.run_words
        ):
            raise ValueError(
                "lines need a word, and runs more than half of a passage's words"
            )

    def needed(self, word_count: np.ndarray | int) -> np.ndarray:
        """Return the minimum occurrences for a unit of this length to count as a duplicate."""
        return np.where(
            word_count < self.run_words, 2 + (self.repeated_words - 1) // word_count, 2
        )


def remove_repeats(docs: DataFrame, units: DedupConfig = DedupConfig()) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``removed_chars`` and ``removed`` for every row.

    ``removed`` lists the removed spans as half-open code point ranges in the original text, each
    with the earliest document that contains part of it. Null text stays null, and null ids sort
    last. Rows with the same id are not deduplicated against each other, so duplicate rows get the
    same result.
    """
    cleaned = _clean_documents(docs.select("doc_id", "text"), units)
    zero = lit(0).cast("long")
    removed_chars = aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.select(
        "row.doc_id", "text", removed_chars.alias("removed_chars"), "removed"
    )


def deduplicate_passages(
    docs: DataFrame, units: DedupConfig = DedupConfig()
) -> DataFrame:
    """Deduplicate ``text``, preserving all columns and dropping rows whose text is fully removed."""
    is_fully_removed = (size("removed") > 0) & ~col("text").rlike(r"\S")
    cleaned = _clean_documents(docs, units).filter(~is_fully_removed)
    return cleaned.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def find_duplicate_spans(docs: DataFrame, units: DedupConfig) -> DataFrame:
    """Return the byte ``spans`` of duplicate units for each document ``key`` that has any.

    Partial aggregation reduces each digest to one row per task before the shuffle. Digests shared
    across documents are materialized, which lets the join split a skewed key, such as a passage
    found in a third of the corpus. Hashing twice is cheaper than persisting all units. Every
    occurrence of a very short line is counted, including within one text or in a duplicate row.
    """
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    occurrences = texts.select("key.*", "text").mapInArrow(
        partial(_extract_unit_batches, units), _UNIT_SCHEMA
    )
    is_short = col("needed") > 2
    duplicate_digests = materialize(
        occurrences.filter(~col("again") | is_short)
        .groupBy("digest")
        .agg(F.min("place").alias("first"), count("*").alias("times"))
        .filter(col("times") > 1)
    )
    span = struct("start", "end", coalesce("first", "place").alias("first"))
    return (
        occurrences.join(duplicate_digests, "digest", "left")
        .filter(col("again") | (col("first") < col("place")))
        .filter(~is_short | (col("times") >= col("needed")))
        .groupBy("place", "variant")
        .agg(sort_array(collect_set(span)).alias("spans"))
        .select(struct("place", "variant").alias("key"), "spans")
    )


def extract_units(data: bytes, units: DedupConfig) -> tuple[np.ndarray, ...]:
    """Return each unit's digest, start and end byte offsets, and duplicate count threshold."""
    hashes = word_hashes(data.lower().split())
    codes = np.frombuffer(data, np.uint8)
    in_word = (codes != ord(" ")) & (
        codes - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )

    line_breaks = np.searchsorted(starts, np.flatnonzero(codes == ord("\n")))
    bounds = np.concatenate([[0], line_breaks, [len(hashes)]])
    lines = np.flatnonzero(np.diff(bounds))
    ngrams = _select_anchor_ngrams(hashes, units)
    # A line that is also a selected n-gram must be listed once, or it would count as its own duplicate.
    packed_ranges = np.union1d(
        bounds[lines] << 32 | bounds[lines + 1], ngrams << 32 | ngrams + units.run_words
    )
    start_words, end_words = np.divmod(packed_ranges, 2**32)

    hash_view = memoryview(hashes)
    digests = word_hashes(
        [hash_view[a:b] for a, b in zip(start_words.tolist(), end_words.tolist())]
    )
    unit_arrays = (
        digests,
        starts[start_words],
        ends[end_words - 1],
        units.needed(end_words - start_words),
    )
    if not len(hashes):
        return unit_arrays
    # Invert the full-text digest to distinguish it from a line with the same words.
    full_text_unit = (
        ~word_hashes([hash_view]),
        starts[:1],
        ends[-1:],
        [units.needed(len(hashes) + 2)],
    )
    return tuple(map(np.concatenate, zip(unit_arrays, full_text_unit)))


def _select_anchor_ngrams(hashes: np.ndarray, units: DedupConfig) -> np.ndarray:
    """Select one n-gram per passage window, by content alone, and return their start word indices."""
    if len(hashes) < units.passage_words:
        return np.empty(0, np.int64)
    ngrams_per_window = units.passage_words - units.run_words + 1
    anchor_words = min(units.run_words, 4 + (units.run_words - 4) % ngrams_per_window)
    # Pack each anchor's position into the low 32 bits, so a window's minimum also gives its position.
    anchors = ngram_hashes(hashes, anchor_words).view(np.int64) & -(2**32)
    minimizers = anchors | np.arange(len(anchors))
    width = anchor_words
    while width < units.passage_words:
        step = min(width - anchor_words + 1, units.passage_words - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    window_starts = np.arange(len(minimizers))
    is_selected = np.zeros(len(hashes), bool)
    is_selected[
        window_starts + ((minimizers & 2**32 - 1) - window_starts) % ngrams_per_window
    ] = True
    return np.flatnonzero(is_selected)


def _extract_unit_batches(
    units: DedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices_by_size(batch["text"], _BYTES_PER_SLICE):
            doc_units = [
                extract_units(data, units)
                for data in iter_values(batch["text"][rows].cast(pa.binary()))
            ]
            digests, starts, ends, min_counts = zip(*doc_units)
            doc_indices = np.repeat(
                np.arange(rows.start, rows.stop),
                [len(doc_digests) for doc_digests in digests],
            )
            columns = {
                "digest": np.concatenate(digests).view(np.int64),
                "place": batch["place"].take(doc_indices),
                "variant": batch["variant"].take(doc_indices),
                "start": np.concatenate(starts, dtype=np.int32),
                "end": np.concatenate(ends, dtype=np.int32),
                "needed": np.concatenate(min_counts, dtype=np.int32),
                "again": np.concatenate(
                    [duplicate_mask(doc_digests) for doc_digests in digests]
                ),
            }
            yield pa.record_batch(columns)


def _clean_documents(docs: DataFrame, units: DedupConfig) -> DataFrame:
    """Return each original ``row`` with its deduplicated ``text`` and the ``removed`` spans."""
    rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    with_spans = rows.join(
        materialize(find_duplicate_spans(docs, units)), "key", "left"
    )
    # Only texts with spans to remove are sent to the Python UDF.
    cleaned = _remove_spans(
        when(col("spans").isNotNull(), sanitize_text("row.text")), col("spans")
    )
    remaining_text = coalesce("cut.text", "row.text").alias("text")
    return with_spans.select("row", cleaned.alias("cut")).select(
        "row", remaining_text, "cut.removed"
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    @arrow_udf(_CLEANED_SCHEMA)
    def clean_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        span_type = pa.struct(
            dict.fromkeys(("start", "end", "first_doc_id"), pa.int64())
        )
        results = [
            (None, []) if data is None else _remove_spans_from_text(data, doc_spans)
            for data, doc_spans in zip(iter_values(texts), iter_values(span_lists))
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "removed": pa.list_(span_type)})
        )

    # Marked nondeterministic so a filter on the result doesn't evaluate the UDF a second time.
    return clean_texts.asNondeterministic()(text.cast("binary"), spans)


def _remove_spans_from_text(
    data: bytes, spans: list[dict[str, int]]
) -> tuple[str, list[tuple[int, int, int]]]:
    fragments = []
    removed = []
    byte_offset = 0
    char_offset = 0
    for start, end, first_doc_id in _merge_spans(data, spans):
        start, end = _extend_over_whitespace(data, byte_offset, start, end)
        fragments.append(data[byte_offset:start].decode())
        char_offset += len(fragments[-1])
        removed.append(
            (
                char_offset,
                char_offset := char_offset + len(data[start:end].decode()),
                first_doc_id,
            )
        )
        byte_offset = end
    return "".join(fragments) + data[byte_offset:].decode(), removed


def _merge_spans(
    data: bytes, spans: list[dict[str, int]]
) -> list[tuple[int, int, int]]:
    """Merge sorted spans that overlap or are separated only by whitespace."""
    merged = []
    for start, end, first_doc_id in (span.values() for span in spans):
        if merged and not data[merged[-1][1] : start].strip():
            start, prev_end, prev_first_doc_id = merged.pop()
            end = max(end, prev_end)
            first_doc_id = min(first_doc_id, prev_first_doc_id)
        merged.append((start, end, first_doc_id))
    return merged


def _extend_over_whitespace(
    data: bytes, prev_end: int, start: int, end: int
) -> tuple[int, int]:
    """Extend a span over the whitespace on one side, preserving the side with more line breaks."""
    before = prev_end + len(data[prev_end:start].rstrip())
    after = end
    while data[after : after + 1].isspace():
        after += 1
    keep_after = data.count(b"\n", end, after) > data.count(b"\n", before, start)
    return (
        (before, end)
        if before and (keep_after or after == len(data))
        else (start, after)
    )
