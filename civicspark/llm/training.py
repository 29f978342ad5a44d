"""Sample labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from civicspark.llm.texts import sanitize_text
from civicspark.operators.relational import deduplicate_by_key, require_between

# The sampled ids are broadcast, at roughly 50 bytes each.
MAX_EXAMPLES = 1_000_000


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    The result is false for a null id.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_docs`` rows, sampled by id hash.

    Rows with a null id or a label other than 0 or 1 are dropped. Duplicate ids are reduced to one
    row with the maximum label and text.
    """
    require_between("the number of training documents", max_docs, 1, MAX_EXAMPLES)
    doc_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    sampled = (
        doc_labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return deduplicate_by_key(
        texts.join(broadcast(sampled), "doc_id"), ["doc_id"], ["text"]
    )


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
