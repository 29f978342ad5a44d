"""Test the inverted multi-index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from civicspark.llm import multi_index, queries
from civicspark.schemas import DOUBLE, LONG, TEXT, columns
from tests.datasets import read_rows
from tests.helpers import assert_same_rows, make_df, records, values

EMBEDDING_SCHEMA = columns(
    vec_id=LONG, embedding=ArrayType(DOUBLE), cell=TEXT, id=TEXT, vector=TEXT
)


def make_embeddings_df(spark, pairs):
    return make_df(
        spark,
        EMBEDDING_SCHEMA,
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs],
    )


def brute_force_knn(vectors, query_ids, k):
    return [
        {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}
        for query_id in query_ids
        for candidates in [
            [
                (math.dist(vectors[query_id], vectors[n]), n)
                for n in vectors
                if n != query_id
            ]
        ]
        for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], start=1)
    ]


def compute_recall(actual, expected):
    expected_pairs = set(values(expected, "query_id", "vec_id"))
    return len(expected_pairs & set(values(actual, "query_id", "vec_id"))) / len(
        expected_pairs
    )


def test_cells_are_ordered_by_ascending_summed_distance():
    rng = np.random.default_rng(1)
    codebook_a = rng.normal(size=(7, 3))
    codebook_b = rng.normal(size=(7, 2))
    query = rng.normal(size=5)
    distances = [math.dist([*a, *b], query) for a in codebook_a for b in codebook_b]
    cells = multi_index.Cells((codebook_a, codebook_b), np.ones(49), 10)
    assert list(cells.nearest_first(query)) == np.argsort(distances).tolist()


def test_exhaustive_search_is_exact_with_skewed_cell(spark):
    points = np.random.default_rng(2).normal(size=(300, 5)).tolist()
    vectors = {n: points[n if n % 3 else 0] for n in range(300)}
    invalid_vectors = [None, [], [0.0] * 5, [1.0] * 4]
    invalid_vectors += [[1, 1, 1, 1, value] for value in (None, math.nan, -math.inf)]
    edge_cases = [
        *enumerate(invalid_vectors, start=1000),
        (None, points[1]),
        (7, vectors[7]),
    ]
    embeddings_df = make_embeddings_df(spark, [*vectors.items(), *edge_cases])
    index = multi_index.build_index(embeddings_df, block_rows=20)
    assert max(values(index.entries.groupBy("block").count(), "count")) < 50
    actual = index.search(
        embeddings_df.filter("vec_id < 9 OR vec_id > 999"), 10, candidates=300
    )
    assert_same_rows(actual, brute_force_knn(vectors, range(9), 10))


def test_clustered_vectors_need_few_candidates(spark):
    rng = np.random.default_rng(3)
    points = 10 * rng.normal(size=(20, 8)).repeat(100, axis=0) + rng.normal(
        size=(2000, 8)
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    index = multi_index.build_index(embeddings_df)
    num_candidates = index.candidates_for(0.98, 10)
    assert num_candidates < 300
    actual = index.search(embeddings_df.filter("vec_id % 50 = 0"), 10, num_candidates)
    assert (
        compute_recall(actual, brute_force_knn(vectors, range(0, 2000, 50), 10)) >= 0.9
    )


@pytest.mark.parametrize("vectors", [{}, {1: [2.0]}, {1: [2.0], 2: [1.0], 3: [3.0]}])
def test_index_smaller_than_k_returns_all_neighbours(spark, vectors):
    embeddings_df = make_embeddings_df(spark, vectors.items())
    index = multi_index.build_index(embeddings_df)
    actual = index.search(embeddings_df, 10, index.candidates_for(0.9, 10))
    assert_same_rows(actual, brute_force_knn(vectors, vectors, 10))


def test_nearest_neighbours_query_reaches_90_percent_recall(spark, corpus_folder):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(corpus_folder, "embeddings")
    }
    actual = records(queries.nearest_neighbours(spark, corpus_folder, every=10))
    assert (
        compute_recall(
            actual, brute_force_knn(vectors, [n for n in vectors if n % 10 == 0], 10)
        )
        >= 0.9
    )
    for query_id, vec_id, score in values(actual, "query_id", "vec_id", "score"):
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )


@pytest.mark.parametrize("scale", [1e-170, 1e-160, 1.0, 1e148, 1e153, 1e200])
@pytest.mark.parametrize("offset", [0.0, 1e5, 1e9])
def test_candidate_mask_keeps_all_nearest_neighbours_and_ties(scale, offset):
    vectors = (
        np.random.default_rng(1).integers(-2, 3, (2000, 6)) / 10 + offset
    ) * scale
    with np.errstate(over="ignore"):
        squared_norms = (vectors**2).sum(1)
        for query in vectors[:50]:
            distances = np.linalg.norm(vectors - query, axis=1)
            mask = multi_index.nearest_candidate_mask(vectors, squared_norms, query, 11)
            assert mask[distances <= np.sort(distances)[10]].all()
            assert mask.sum() < 100 or (scale, offset) != (1.0, 0.0)
