"""Test the cutting-stock solver against brute force, and sequence packing with a round trip."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from civicspark.llm import cutting_stock, packing, queries
from tests.helpers import assert_same_rows, records, values
from tests.llm.corpus import crc32, documents, make_edge_case_rows, generate_text


@pytest.mark.parametrize("seed", range(20))
def test_knapsack_finds_optimal_pattern(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(2, 20), 4, replace=False))
    prices = sizes * rng.uniform(-0.2, 1, 4)
    feasible = [
        c
        for c in product(*(range(23 // size + 1) for size in sizes))
        if sizes @ c <= 23
    ]
    pattern = cutting_stock.best_pattern(sizes, prices, 23)
    assert sizes @ pattern <= 23
    assert prices @ pattern == pytest.approx(
        max(prices @ counts for counts in feasible)
    )


def test_plan_uses_fewer_bins_than_first_fit_decreasing():
    # For these sizes, first-fit decreasing uses 11 bins for every 9 in the optimal packing.
    demand = np.zeros(100, np.int64)
    demand[[50, 26, 25, 22]] = np.array([6, 6, 6, 12]) * 10**9
    plan = cutting_stock.plan_patterns(demand)
    assert sum(plan.values()) <= 9 * 10**9 + 1


@pytest.mark.parametrize("most", [0, 1, 5, 10**11])
def test_plan_meets_demand_exactly(most):
    demand = np.random.default_rng(most).integers(0, most + 1, 64)
    planned_counts = np.zeros(64, np.int64)
    for pattern, num_bins in cutting_stock.plan_patterns(demand).items():
        assert sum(pattern) <= 64 and num_bins > 0
        np.add.at(planned_counts, np.array(pattern) - 1, num_bins)
    assert planned_counts.tolist() == demand.tolist()


def test_sequences_contain_every_token_exactly_once(spark, encoding, ids_of):
    rng = random.Random(1)
    rows = make_edge_case_rows() + [
        {"doc_id": n, "text": generate_text(n, rng.randint(1, 70))} for n in range(200)
    ]
    packed_df = packing.pack_documents(
        documents(spark, rows), encoding, 128, step=2, with_ids=True
    )

    expected = [
        (row["doc_id"], start, tuple(token_ids[start : start + 128]))
        for row in rows
        for token_ids in [ids_of(row["text"])]
        for start in range(0, len(token_ids), 128)
    ]
    actual = []
    sequences = records(packing.build_sequences(packed_df, pad_id=-1, length=128))
    for sequence in sequences:
        token_ids, num_tokens = sequence["ids"], sequence["n_tokens"]
        assert token_ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [-1] * (128 - num_tokens)
        )
        for offset, doc_id, start, length in (
            piece.values() for piece in sequence["pieces"]
        ):
            actual.append((doc_id, start, tuple(token_ids[offset : offset + length])))
    assert Counter(actual) == Counter(expected)
    assert values(sequences, "sequence_id") == list(range(len(sequences)))
    assert all(row["ids_crc32"] == crc32(row["ids"]) for row in records(packed_df))


def test_packing_is_independent_of_partitioning_and_block_count(
    spark, encoding, monkeypatch
):
    docs = documents(spark, [generate_text(n, 5 + n % 3) for n in range(300)])
    expected = records(packing.pack_documents(docs, encoding, 64))
    monkeypatch.setattr(packing, "block_count", lambda _: 5)
    assert_same_rows(
        packing.pack_documents(docs.repartition(2), encoding, 64), expected
    )


def test_empty_input_returns_empty_result(spark, encoding):
    assert packing.pack_documents(documents(spark, []), encoding).isEmpty()


def test_packed_pieces_query_has_under_one_percent_padding(spark, corpus_folder):
    sequence_lengths = defaultdict(int)
    packed_df = queries.packed_pieces(spark, corpus_folder)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)
