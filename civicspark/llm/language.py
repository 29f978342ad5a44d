"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a text or a language. Each text is assigned
the language whose profile has the smallest out-of-place distance to its own.

Texts are lowercased and padded with spaces, and each run of non-letters collapses to one space.
N-grams have one to three characters. Frequency ties are broken by length, then by code points.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, desc, sort_array, struct

from civicspark.llm.texts import code_points, iter_values, slices_by_size, sanitize_text
from civicspark.operators.relational import rank_within_groups

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BITS_PER_CHARACTER = 21
_SPACE = ord(" ")
_BYTES_PER_SLICE = 2**20


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` packed n-grams per language, in descending order of frequency."""

    grams: dict[str, np.ndarray]
    size: int


def learn_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams for each ``lang``.

    Rows with a null language are ignored, and duplicate rows are all counted. Counts are
    pre-aggregated map-side, so shuffle size depends on the alphabets rather than the corpus size.
    """
    texts = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    counts = (
        texts.mapInArrow(_count_ngrams, "lang string, gram bigint, times bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
    )
    top_ngrams = rank_within_groups(counts, ["lang"], [desc("times"), "gram"], size)
    profile = sort_array(collect_list(struct("rank", "gram")))["gram"]
    rows = (
        top_ngrams.groupBy("lang")
        .agg(profile)
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(
        {lang: np.array(ngrams, np.int64) for lang, ngrams in rows}, size
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_size: int = 300
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, without a shuffle.

    The distance is the sum of rank differences over a text's ``text_size`` most frequent n-grams,
    with the profile size as the penalty for an n-gram missing from the language. The score is 1 at
    zero distance and 0 at the maximum. Ties go to the first language in code point order. A text
    with no letters gets ``und`` with score 0, as does every text if ``profiles`` is empty.
    """
    if not 1 <= text_size <= profiles.size:
        raise ValueError(
            "text_size must be from 1 to the size of the language profiles"
        )
    prediction = _nearest_language(sanitize_text(), profiles, text_size)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def packed_ngrams(text: str) -> np.ndarray:
    """Return all n-grams of the text, each with its code points bit-packed into one integer."""
    chars = code_points(f" {text.lower()} ")
    is_letter = np.char.isalpha(chars.view("U1"))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = True
    unigrams = np.where(is_letter, chars, _SPACE)[keep_mask].astype(np.int64)
    bigrams = unigrams[:-1] << _BITS_PER_CHARACTER | unigrams[1:]
    trigrams = bigrams[:-1] << _BITS_PER_CHARACTER | unigrams[2:]
    return np.concatenate([chars[is_letter], bigrams, trigrams])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices_by_size(batch["text"], _BYTES_PER_SLICE):
            ngrams_by_lang = defaultdict(list)
            for lang, text in zip(
                iter_values(batch["lang"][rows]), iter_values(batch["text"][rows])
            ):
                ngrams_by_lang[lang].append(packed_ngrams(text))
            for lang, ngram_arrays in ngrams_by_lang.items():
                ngrams, counts = np.unique(
                    np.concatenate(ngram_arrays), return_counts=True
                )
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "gram": ngrams, "times": counts})


def _nearest_language(
    text: Column, profiles: LanguageProfiles, text_size: int
) -> Column:
    languages = sorted(profiles.grams)
    max_penalty = profiles.size
    # The last entry is a sentinel that sorts after every n-gram and covers out-of-vocabulary ones.
    vocab = np.unique(
        np.concatenate([[np.iinfo(np.int64).max], *profiles.grams.values()])
    )
    ranks = np.full(
        (len(vocab), len(languages)),
        2 * max_penalty,
        np.min_scalar_type(2 * max_penalty),
    )
    for lang_index, lang in enumerate(languages):
        ngrams = profiles.grams[lang]
        ranks[np.searchsorted(vocab, ngrams), lang_index] = np.arange(len(ngrams))

    def predict(doc_text: str) -> tuple[str, float]:
        ngrams, counts = np.unique(packed_ngrams(doc_text), return_counts=True)
        if not len(ngrams) or not languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:text_size]]
        indices = np.searchsorted(vocab, profile)
        indices[vocab[indices] != profile] = -1
        rank_diffs = np.abs(ranks[indices] - np.arange(len(profile))[:, None])
        distances = np.minimum(rank_diffs, max_penalty).sum(axis=0)
        best = distances.argmin()
        return languages[best], 1 - distances[best] / (max_penalty * len(profile))

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(
            [predict(doc_text) for doc_text in iter_values(texts)], result_type
        )

    return predict_language(text)
