"""Predefined corpus queries. Each takes a session and a data folder, and processes a full table.

The classifiers exclude one fold of the documents from training and flag it in ``held_out``, so
their accuracy can be evaluated directly from the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from civicspark.llm import (
    language,
    mixing,
    multi_index,
    packing,
    quality,
    repeats,
    simhash,
    token_files,
    toxicity,
)
from civicspark.llm.inputs import read_documents, read_embeddings, read_labels
from civicspark.llm.tokens import Encoding
from civicspark.llm.training import in_fold
from civicspark.session import scratch_folder
from civicspark.sources.inputs import repartition_documents

TOKENIZER_FILE = "byte_bpe_50k.json"
PACKED_END_ID = 1
STORED_END_ID = 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language using profiles trained on three quarters of the corpus."""
    docs = repartition_documents(read_documents(spark, folder))
    held_out = in_fold(4, 2)
    profiles = language.learn_profiles(docs.filter(~held_out))
    return _with_held_out_flag(language.identify_languages(docs, profiles), held_out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high-quality prose."""
    docs = repartition_documents(read_documents(spark, folder))
    return _with_held_out_flag(
        quality.score_quality(docs, quality_model(docs, folder)), _is_label_held_out()
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, and the words that contribute to it."""
    docs = repartition_documents(read_documents(spark, folder))
    model = toxicity.train_toxicity_model(docs, _training_labels(spark, folder))
    return _with_held_out_flag(
        toxicity.score_toxicity(docs, model), _is_label_held_out()
    )


def nearest_neighbours(
    spark: SparkSession,
    folder: str,
    k: int = 10,
    every: int = 100,
    recall: float = 0.98,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is a multiple of ``every``."""
    embeddings = read_embeddings(spark, folder)
    index = multi_index.build_index(embeddings)
    query_vectors = embeddings.filter(col("vec_id") % every == 0)
    return index.search(query_vectors, k, index.candidates_for(recall, k))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is sampled into a mix the same size as the corpus."""
    return mixing.mix_sources(read_documents(spark, folder), rotating_weights)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    encoding = Encoding.from_file(TOKENIZER_FILE, PACKED_END_ID)
    return packing.pack_documents(
        repartition_documents(read_documents(spark, folder)), encoding
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        repartition_documents(read_documents(spark, folder))
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate lines and passages from each document, and report the removed spans."""
    return repeats.remove_repeats(repartition_documents(read_documents(spark, folder)))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokenized corpus to a new shared scratch folder and return its manifest."""
    path = scratch_folder(spark, "tokens")
    encoding = Encoding.from_file(TOKENIZER_FILE, STORED_END_ID)
    token_files.write_token_files(read_documents(spark, folder), path, encoding)
    return token_files.token_manifest(token_files.read_token_files(spark, path))


def quality_model(docs: DataFrame, folder: str) -> np.ndarray:
    """Train the quality model on ``docs`` and the folder's training labels, returning its weights."""
    return quality.train_quality_model(
        docs, _training_labels(docs.sparkSession, folder)
    )


def rotating_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def _is_label_held_out() -> Column:
    return in_fold(5, 0)


def _training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_labels(spark, folder).filter(~_is_label_held_out())


def _with_held_out_flag(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
