"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are unigrams and bigrams of both words and word shapes. A shape encodes a word's
case, its punctuation and whether it occurred earlier in the text, so all-caps text, markup and
repetition are detected even in words not seen during training. The log-scale word count is an
additional feature.

Training runs Follow-the-Regularized-Leader (McMahan et al., 2013) on a fixed number of shards in
parallel, and averages their state after every pass (McDonald et al., 2010). Shard assignment and
row order are derived from the document ids, so the model is reproducible on any cluster.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64

from civicspark.llm.texts import (
    iter_values,
    iter_arrays,
    ngram_hashes,
    to_list_array,
    duplicate_mask,
    sanitize_text,
    word_hashes,
)
from civicspark.llm.training import labelled_sample, sigmoid
from civicspark.session import materialize

# Minimum quality score for a document to be kept.
THRESHOLD = 0.3

# Maps each byte to its word-shape character class. Non-ASCII bytes count as lowercase letters.
_BYTE_CLASSES = np.arange(256, dtype=np.uint8)
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("x")
_BYTE_CLASSES[[*string.ascii_uppercase.encode()]] = ord("X")
_BYTE_CLASSES[[*string.digits.encode()]] = ord("0")


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters. ``alpha`` and ``beta`` set the decaying per-feature learning rate."""

    features: int = 2**18
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.01
    shards: int = 4
    passes: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the sums of adjusted gradients ``z`` and squared gradients ``n``."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Apply the FTRL update for one example, modifying ``z`` and ``n`` in place."""
        old_n = n[indices]
        weights = self.weights(z[indices], old_n)
        gradient = (sigmoid(weights @ values) - label) * values
        n[indices] = new_n = old_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    settings: FtrlConfig = FtrlConfig(),
) -> np.ndarray:
    """Train on at most ``max_examples`` labelled texts and return the hashed feature weights.

    ``labelled_sample`` selects the examples. If there are none, all weights are 0 and all scores 0.5.
    """
    examples = materialize(
        labelled_sample(docs, labels, label, max_examples)
        .withColumn("shard", pmod(F.hash("doc_id"), settings.shards))
        .repartitionById(settings.shards, "shard")
        .sortWithinPartitions(xxhash64("doc_id"), "doc_id")
        .select(
            "shard", "label", _vectorize(col("text"), settings.features).alias("vector")
        )
        .select("shard", "label", "vector.*")
    )
    state = np.zeros((2, settings.features))
    for _ in range(settings.passes):
        train_pass = partial(_train_shards, settings, state)
        shard_results = examples.mapInArrow(
            train_pass, "shard int, state array<double>"
        ).toArrow()
        if not shard_results:
            break
        shard_states = (
            shard_results.sort_by("shard")["state"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        state = shard_states.reshape(-1, *state.shape).mean(axis=0)
    return settings.weights(*state)


def quality_score(weights: np.ndarray, text: Column | str = "text") -> Column:
    """Compute the probability of label 1 with a sparse dot product. Null text is scored as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        vectors = (
            sparse_vector(doc_text, len(weights)) for doc_text in iter_values(texts)
        )
        logits = [weights[indices] @ values for indices, values in vectors]
        return pa.array(sigmoid(np.array(logits, np.float64)))

    # Marked nondeterministic so Spark doesn't push a score filter down to a stage with fewer tasks.
    return score.asNondeterministic()(sanitize_text(text))


def score_quality(
    docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for every row."""
    scored = docs.select("doc_id", quality_score(weights).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def sparse_vector(text: str, num_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of the full text, and their values.

    Each value is the square root of the feature's relative frequency within its feature group, so
    each group has unit L2 norm.
    """
    data = text.encode()
    words = word_hashes(data.lower().split())
    shapes = _shape_hashes(data) + duplicate_mask(words)
    length_bucket = word_hashes([b"words: 2^%d" % len(words).bit_length()])
    intercept = np.zeros(1, np.uint64)
    feature_groups = [
        words,
        ngram_hashes(words, 2),
        shapes,
        ngram_hashes(shapes, 2),
        length_bucket,
        intercept,
    ]
    group_sizes = np.array([len(group) for group in feature_groups])
    hashed_indices = (np.concatenate(feature_groups) % np.uint64(num_features)).astype(
        np.int32
    )
    indices, inverse = np.unique(hashed_indices, return_inverse=True)
    return indices, np.sqrt(
        np.bincount(inverse, 1 / np.repeat(group_sizes, group_sizes))
    )


def _shape_hashes(data: bytes) -> np.ndarray:
    classes = _BYTE_CLASSES[np.frombuffer(b" " + data, np.uint8)]
    return word_hashes(classes[1:][classes[1:] != classes[:-1]].tobytes().split())


def _vectorize(text: Column, num_features: int) -> Column:
    @arrow_udf("indices array<int>, values array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        vectors = [
            sparse_vector(doc_text, num_features) for doc_text in iter_values(texts)
        ]
        indices = to_list_array([indices for indices, _ in vectors], np.int32)
        values = to_list_array([values for _, values in vectors], np.float32)
        return pa.StructArray.from_arrays([indices, values], ["indices", "values"])

    return extract_features(text)


def _train_shards(
    settings: FtrlConfig, start: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(
            iter_values(batch["shard"]),
            iter_arrays(batch["indices"]),
            iter_arrays(batch["values"]),
            iter_values(batch["label"]),
        )
    )
    for shard, examples in groupby(rows, itemgetter(0)):
        state = start.copy()
        for _, indices, values, label in examples:
            settings.update(*state, indices, values, label)
        flat_state = to_list_array([state.ravel()], np.float64)
        yield pa.record_batch(
            {"shard": pa.array([shard], pa.int32()), "state": flat_state}
        )
