"""Shared helpers for the text operators: Arrow batch access, word hashing and document keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct

from civicspark.llm.ordering import MAX_ID

# A word is any sequence of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"

# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROWS_PER_SLICE = 64


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes and convert null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def document_key(
    doc_id: Column | str = "doc_id", text: Column | str = "text"
) -> Column:
    """Build a non-null key that sorts documents by id, with null ids last.

    Duplicate rows share a key. Different texts with the same id get different keys.
    """
    sort_id = coalesce(doc_id, lit(MAX_ID)).alias("place")
    return struct(sort_id, F.hash(text).alias("variant"))


def iter_values(values: pa.Array) -> Iterator:
    """Yield the values as Python objects, converting a small slice at a time to limit memory use."""
    for start in range(0, len(values), _ROWS_PER_SLICE):
        yield from values.slice(start, _ROWS_PER_SLICE).to_pylist()


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices of about ``target_bytes`` bytes, without splitting any text."""
    offsets, _ = offsets_and_bytes(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_bytes, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def offsets_and_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' boundary offsets and a zero-copy view of their UTF-8 bytes."""
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, offset_dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive pair hashes."""
    mixed = (first * _HASH_MULTIPLIER + second) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words by repeatedly doubling shorter n-grams."""
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width += step
    return hashes


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of a value after its first."""
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.unique(values, return_index=True)[1]] = False
    return is_duplicate


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array from one NumPy array per row."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *rows], dtype=dtype)
    )


def iter_arrays(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Iterate over the rows of an Arrow list array as NumPy views. It must not contain nulls."""
    values = lists.values.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_pylist()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))
