"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.datasets import read_rows
from tests.helpers import records, values
from tests.llm.corpus import (
    documents,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
)


def run(spark, input_dir, output_dir):
    """Run the pipeline and return the output rows of each stage."""
    corpus_pipeline.run(spark, str(input_dir), str(output_dir))
    return [
        records(pq.read_table(output_dir / name)) for name, _ in corpus_pipeline.STAGES
    ]


def assert_packing_is_lossless(segments, mixed_rows, ids_of):
    packed_token_counts = Counter()
    expected_token_counts = Counter()
    for segment in segments:
        packed_token_counts[segment["doc_id"]] += segment["length"]
    for row in mixed_rows:
        expected_token_counts[row["doc_id"]] += len(ids_of(row["text"]))
    assert packed_token_counts == expected_token_counts


def test_applies_every_stage(spark, corpus_folder, tmp_path, ids_of):
    input_by_id = {row["doc_id"]: row for row in read_rows(corpus_folder, "documents")}
    filtered, deduped, trimmed, mixed, segments = run(spark, corpus_folder, tmp_path)

    retained_ids = {row["doc_id"] for row in filtered}
    labels = read_rows(corpus_folder, "labels")
    assert sum(
        (row["doc_id"] in retained_ids) != row["quality"] for row in labels
    ) < 0.02 * len(labels)
    assert all(
        row == input_by_id[row["doc_id"]] and row["doc_id"] in retained_ids
        for row in filtered + deduped
    )
    assert (
        0.85 * len(filtered)
        < len({row["text"] for row in deduped})
        == len(deduped)
        < len(filtered)
    )

    def count_duplicate_ngrams(rows):
        word_lists = [row["text"].split() for row in rows]
        ngram_counts = Counter(
            hash(tuple(w[i : i + 50])) for w in word_lists for i in range(len(w) - 49)
        )
        return ngram_counts.total() - len(ngram_counts)

    assert count_duplicate_ngrams(deduped) > 0 == count_duplicate_ngrams(trimmed)
    assert all(
        row["n_chars"] == len(row["text"]) and row.keys() == input_by_id[0].keys()
        for row in trimmed
    )

    trimmed_by_id = {row["doc_id"]: row for row in trimmed}
    assert all(row == trimmed_by_id[row["doc_id"]] for row in mixed)
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert len(copy_counts) < len(trimmed) and 2 <= max(copy_counts.values()) <= 3
    assert_packing_is_lossless(segments, mixed, ids_of)


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()], ids=["no rows", "odd rows"]
)
def test_handles_empty_and_edge_case_inputs(spark, tmp_path, ids_of, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    invalid_labels_df = make_labels_df(spark, "quality", [(None, 0), (-5, None)])
    invalid_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    filtered, deduped, _, mixed, segments = run(spark, tmp_path, tmp_path / "stages")
    assert len(filtered) == len(rows) and len(deduped) == max(0, len(rows) - 3)
    assert_packing_is_lossless(segments, mixed, ids_of)


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    documents(spark, ["a", "b", "c"]).write.parquet(str(tmp_path / "documents.parquet"))
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs, folder):
            started_stages.append(name)
            return docs.filter(condition)

        return name, stage

    def resume(*stages):
        return corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path / "out"), True, stages
        )

    first = make_filter_stage("first", "doc_id > 0")
    second = make_filter_stage("second", "doc_id < 2")
    resume(first)
    # Simulate the partial file left by an interrupted write.
    partial_file = tmp_path / "out/second/part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_bytes(b"PAR1")

    assert (
        values(resume(first, second), "text")
        == values(resume(first, second), "text")
        == ["b"]
    )
    assert started_stages == ["first", "second"] and partial_file.exists()


def test_cli_writes_sequences_containing_every_token_id(spark, tmp_path, ids_of):
    texts = [generate_text(n, 100 * n + 50) for n in range(12)]
    documents(spark, texts + texts[:3]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_labels_df(spark, "quality", []).write.parquet(str(tmp_path / "labels.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out"), "--sequences"])

    unpacked_ids = [[] for _ in texts]
    segments = [
        (
            segment["start"],
            segment["doc_id"],
            sequence["ids"][segment["offset"] :][: segment["length"]],
        )
        for sequence in pq.read_table(tmp_path / "out/sequences").to_pylist()
        for segment in sequence["pieces"]
    ]
    for _, doc_id, token_ids in sorted(segments):
        unpacked_ids[doc_id] += token_ids
    assert unpacked_ids == list(map(ids_of, texts))
