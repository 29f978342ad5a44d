"""Encode text as token ids using a ``tokenizers`` JSON definition."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, decoders
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from civicspark.llm.texts import (
    iter_values,
    iter_arrays,
    to_list_array,
    offsets_and_bytes,
    slices_by_size,
    sanitize_text,
)

_BYTES_PER_DICTIONARY = 2**24
_WORDS_REMEMBERED = 2**19
_BYTES_PER_OUTPUT_BATCH = 2**20
_BYTES_IN_CACHE = 2**16
_WORDS_PER_CALL = 512

# A space followed by Latin or Cyrillic letters, which pre-tokenization never splits.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ɿЀ-ѿ]+$"


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON definition, which is sent to executors, and its end-of-text token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, name: str, end_id: int, folder: str | None = None) -> Encoding:
        """Load a tokenizer definition from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenize ``doc_id`` and non-null ``text`` batches into small batches of ids, in order."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder_cls = (
            _CachedWordEncoder if _supports_word_caching(tokenizer) else _TextEncoder
        )
        encoder = encoder_cls(tokenizer, self.end_id)
        for batch in batches:
            offset = 0
            for ids in encoder.encode(batch["text"]):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].slice(offset, len(ids)), "ids": ids}
                )
                offset += len(ids)


def texts_to_encode(docs: DataFrame) -> DataFrame:
    """Select the columns that ``Encoding.encode`` expects."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def checksums(ids: pa.ListArray) -> pa.Array:
    """Compute the CRC-32 of each row's token ids, serialized as little-endian uint32."""
    rows = (row.astype("<i4", copy=False) for row in iter_arrays(ids))
    return pa.array(map(zlib.crc32, rows), pa.int64())


class _TextEncoder:
    """Encoder that passes each full text to the tokenizer. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        self._tokenizer = tokenizer
        self._end_id = np.int32(end_id)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        for rows in slices_by_size(texts, _BYTES_PER_OUTPUT_BATCH):
            ids = [
                np.append(self._ids(text), self._end_id)
                for text in iter_values(texts[rows])
            ]
            yield to_list_array(ids, np.int32)

    def _ids(self, text: str | list[str]) -> np.ndarray:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        (encoded,) = self._tokenizer.encode_batch_fast([text], **options)
        return np.fromiter(encoded.ids, np.int32, len(encoded))


class _CachedWordEncoder(_TextEncoder):
    """Encoder that caches token ids per word, producing the same output several times faster.

    Texts are split into words only at guaranteed byte-level pre-tokenization boundaries.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        super().__init__(tokenizer, end_id)
        vocabulary = tokenizer.get_vocab()
        self._bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._bytes_of[list(vocabulary.values())] = list(map(len, vocabulary))
        self._added = [
            t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()
        ]
        # "Ġ" encodes a space. If only whitespace tokens span one, adjacent words cannot merge.
        spanning_tokens = [token for token in vocabulary if "Ġ" in token[1:]]
        self._spans_words = bool(decoders.ByteLevel().decode(spanning_tokens).strip())
        self._known = pa.array([], pa.string())
        self._known_ids = to_list_array([], np.int32)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        for rows in slices_by_size(texts, _BYTES_PER_DICTIONARY):
            yield from self._encode_together(texts[rows])

    def _encode_together(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        words, word_offsets = self._split_into_words(texts)
        word_indices, ids_by_word = self._look_up(words)
        for rows in slices_by_size(texts, _BYTES_PER_OUTPUT_BATCH):
            batch_offsets = word_offsets[rows.start : rows.stop + 1]
            encoded_words = ids_by_word.take(
                word_indices[batch_offsets[0] : batch_offsets[-1]]
            )
            starts = encoded_words.offsets.to_numpy()[batch_offsets - batch_offsets[0]]
            ids = np.insert(encoded_words.values.to_numpy(), starts[1:], self._end_id)
            yield pa.ListArray.from_arrays(
                starts + np.arange(len(starts), dtype=np.int32), ids
            )

    def _look_up(self, words: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Return each word's dictionary index and each entry's token ids, cached entries first."""
        encoded = pa.concat_arrays([self._known, words]).dictionary_encode()
        num_cached = len(self._known)
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(encoded.dictionary[num_cached:])]
        )
        # Frequent words tend to appear early, so keep the earliest entries in the cache.
        self._known = encoded.dictionary[:_WORDS_REMEMBERED]
        self._known_ids = ids[:_WORDS_REMEMBERED]
        return encoded.indices[num_cached:], ids

    def _split_into_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        offsets, data = offsets_and_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data), _BYTES_IN_CACHE):
            chunk = data[start : start + _BYTES_IN_CACHE]
            is_start[start : start + len(chunk)] = _safe_token_boundaries(chunk)
        for added_token in self._added:
            for match in re.finditer(re.escape(added_token), data.data):
                is_start[match.start() + 1 : match.end()] = False
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return _to_string_array(starts, data), np.searchsorted(starts, offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD))
        order = np.argsort(~is_plain, kind="stable")
        num_plain = is_plain.sum()
        offsets, data = offsets_and_bytes(words := words.take(order))

        # Regex splitting takes half of the tokenizer's time, and these words are already split.
        self._tokenizer.pre_tokenizer.use_regex = self._spans_words
        runs = _to_string_array(
            np.append(offsets[:num_plain:_WORDS_PER_CALL], offsets[num_plain]), data
        )
        id_chunks = [np.empty(0, np.int32), *map(self._ids, iter_values(runs))]
        self._tokenizer.pre_tokenizer.use_regex = True
        for start in range(num_plain, len(words), _WORDS_PER_CALL):
            id_chunks.append(self._ids(words.slice(start, _WORDS_PER_CALL).to_pylist()))

        ids = np.concatenate(id_chunks)
        starts = np.searchsorted(np.cumsum(self._bytes_of[ids]), offsets, side="right")
        return pa.ListArray.from_arrays(starts.astype(np.int32), ids).take(
            np.argsort(order)
        )


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and (pre_tokenizer.use_regex, pre_tokenizer.add_prefix_space) == (True, False)
        and isinstance(model, BPE)
        and not (model.dropout or model.ignore_merges)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and all(
            token.content.isascii()
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _safe_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that start a token in any context. Missed ones only affect speed.

    Marks an ASCII non-letter after an ASCII letter, a space or line feed after a non-whitespace
    character (visible ASCII, or U+00C0 to U+07FF), and a letter after such a line feed.
    """
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    ends_visible = data.view(np.int8) > ord(" ")
    ends_visible[1:] |= data[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3
    ends_line = ends_visible[:-1] & (data[1:] == ord("\n"))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[1:] |= ends_line | ends_visible[:-1] & (data[1:] == ord(" "))
    is_boundary[2:] |= ends_line[:-1] & is_letter[2:]
    return is_boundary


def _to_string_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
