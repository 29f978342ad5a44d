"""Tests for the quality classifier: FTRL update rule, determinism and held-out accuracy."""

import math
from statistics import fmean

import numpy as np
import pytest

from civicspark.llm import quality, queries
from civicspark.llm.training import labelled_sample
from tests.datasets import read_rows
from tests.helpers import assert_same_rows, records, values
from tests.llm.corpus import (
    documents,
    make_labels_df,
    make_edge_case_rows,
    get_plan_text,
    generate_text,
)

SMALL_FTRL = quality.FtrlConfig(features=2**12, passes=2)
TEXTS = [
    generate_text(n) if n % 3 else generate_text(n).upper().replace(" ", "!! ")
    for n in range(60)
]
QUALITY_LABELS = [(n, int(n % 3 > 0)) for n in range(40)]


def test_ftrl_update_matches_published_algorithm():
    config = quality.FtrlConfig(features=3, alpha=0.5, beta=1.0, l1=0.2, l2=0.1)
    state = np.zeros((2, 3))
    z = [0.0] * 3
    n = [0.0] * 3

    def compute_weight(i):
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for x, label in [({0: 1.0, 1: 0.5}, 1), ({1: 2.0, 2: 0.01}, 0), ({0: 1.0}, 1)] * 3:
        config.update(*state, np.array(list(x)), np.array(list(x.values())), label)
        p = 1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in x)))
        for i in x:
            g = (p - label) * x[i]
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += g * g
    assert config.weights(*state) == pytest.approx(
        [compute_weight(0), compute_weight(1), 0]
    )


def test_model_is_independent_of_partitioning_and_scores_every_row(spark):
    docs_df = documents(spark, TEXTS)
    labels_df = make_labels_df(spark, "quality", QUALITY_LABELS)
    weights = quality.train_quality_model(docs_df, labels_df, settings=SMALL_FTRL)
    repartitioned_weights = quality.train_quality_model(
        docs_df.repartition(5), labels_df, settings=SMALL_FTRL
    )
    assert weights.tolist() == repartitioned_weights.tolist()

    scored_df = quality.score_quality(docs_df, weights)
    assert values(scored_df, "doc_id", "predicted") == [
        (n, int(n % 3 > 0)) for n in range(60)
    ]
    assert "Exchange" not in get_plan_text(scored_df)

    def make_expected_row(row):
        indices, feature_values = quality.sparse_vector(row["text"] or "", len(weights))
        score = 1 / (
            1 + math.exp(-sum(weights[i] * x for i, x in zip(indices, feature_values)))
        )
        return {"doc_id": row["doc_id"], "score": score, "predicted": int(score >= 0.3)}

    edge_case_scores_df = quality.score_quality(
        documents(spark, make_edge_case_rows()), weights
    )
    assert_same_rows(
        edge_case_scores_df, list(map(make_expected_row, make_edge_case_rows()))
    )


def test_sample_respects_limit_and_deduplicates_valid_ids(spark):
    docs_df = documents(spark, make_edge_case_rows())
    labels = [
        (-5, 0),
        (-5, 1),
        (None, 1),
        (1000, 0),
        (1001, None),
        (1002, 7),
        (1003, 1),
        (77, 1),
    ]
    sample_df = labelled_sample(
        docs_df, make_labels_df(spark, "quality", labels), "quality", 3
    )
    assert values(sample_df, "doc_id", "label") == [(-5, 1), (1000, 0), (1003, 1)]
    assert (
        labelled_sample(
            docs_df, make_labels_df(spark, "quality", labels), "quality", 2
        ).count()
        == 2
    )


def test_model_trained_without_labels_accepts_every_document(spark):
    weights = quality.train_quality_model(
        documents(spark, []), make_labels_df(spark, "quality", [])
    )
    scored_df = quality.score_quality(documents(spark, [None, "text"]), weights)
    assert values(scored_df, "score", "predicted") == [(0.5, 1)] * 2


def test_held_out_recall_exceeds_threshold_per_class(spark, corpus_folder):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(corpus_folder, "labels")
    }
    rows = records(queries.document_quality(spark, corpus_folder))
    assert len(rows) == len(read_rows(corpus_folder, "documents"))
    for label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and labels_by_id.get(row["doc_id"]) == label
        ]
        assert fmean(row["predicted"] == label for row in held_out_rows) > 0.9
