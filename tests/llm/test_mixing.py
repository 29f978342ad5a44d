"""Test source mixing against hand-computed targets and sort-based reference sampling."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import xxhash64

from civicspark.llm import mixing
from civicspark.llm.queries import rotating_weights
from tests.helpers import records, values
from tests.llm.corpus import documents, make_edge_case_rows, get_plan_text

SOURCES = ("hot", "hot", "Z", "hot", "é", None)
ROWS = [
    {"doc_id": n, "text": "word\t" * (1 + n % 7), "source": SOURCES[n % 6]}
    for n in range(30_000)
]


def test_capped_targets_redistribute_excess_until_within_caps():
    weights = {"a": 1, "b": 2, "c": 3, "d": 1}
    caps = {"a": 500, "b": 45, "c": 15, "d": 0, "e": 9}
    targets = mixing.capped_targets(Fraction(100), weights, caps)
    assert targets == {"a": 40, "b": 45, "c": 15, "d": 0, "e": 0}
    assert sum(mixing.capped_targets(Fraction(9999), weights, caps).values()) == 560


def test_threshold_sampling_matches_sorting_by_hash(spark):
    docs = documents(spark, ROWS)
    mixed_df = mixing.mix_sources(docs, rotating_weights, shares=[0.3, 1.0])
    assert "Sort" not in get_plan_text(mixed_df)
    rows = {(row["share"], row["doc_id"]): row for row in records(mixed_df)}
    hashes = dict(docs.select("doc_id", xxhash64("doc_id", "text")).collect())
    sorted_ids = sorted(hashes, key=lambda doc_id: hashes[doc_id] % 2**64)
    total_words = sum(len(row["text"].split()) for row in ROWS)

    for share in (0.3, 1.0):
        for source, weight in {"Z": 1, "hot": 2, "é": 3, None: 1}.items():
            source_rows = [
                rows[share, doc_id]
                for doc_id in sorted_ids
                if ROWS[doc_id]["source"] == source
            ]
            assert source_rows[0]["target"] == pytest.approx(
                share * total_words * weight / 7
            )
            epochs, remaining = divmod(
                source_rows[0]["target"], sum(row["size"] for row in source_rows)
            )
            for row in source_rows:
                assert row["taken"] == row["size"] * (
                    epochs + (remaining >= row["size"] / 2)
                )
                remaining -= row["size"]
    assert all(
        rows[0.3, doc_id]["copies"] <= rows[1.0, doc_id]["copies"] for doc_id in hashes
    )


def test_mixed_documents_replicates_full_rows_according_to_plan(spark):
    rows = [*make_edge_case_rows(), {"doc_id": 1, "text": None, "source": "wordless"}]
    docs = documents(spark, rows)
    plan = records(mixing.mix_sources(docs, rotating_weights))
    assert values(plan, "size") == sorted(
        len((r["text"] or "").encode().split()) for r in rows
    )
    assert {row["copies"] for row in plan if row["source"] == "a"} == {3}
    assert {row["target"] for row in plan if row["source"] == "wordless"} == {0}

    mixed_df = mixing.mixed_documents(docs, rotating_weights)
    assert mixed_df.columns == docs.columns and set(
        values(mixed_df, "size", "row")
    ) == {("extra", "extra")}
    expected = Counter(row["doc_id"] for row in plan for _ in range(row["copies"]))
    assert Counter(values(mixed_df, "doc_id")) == expected


def test_empty_input_returns_empty_result(spark):
    assert mixing.mix_sources(documents(spark, []), rotating_weights).isEmpty()


def test_rejects_plan_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PLAN_ROWS", 3)
    with pytest.raises(ValueError, match="sources"):
        mixing.mix_sources(documents(spark, ROWS[:6]), rotating_weights)
