"""Tests that encoding matches the underlying tokenizer and ORC token files round-trip exactly."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from civicspark.llm import token_files, tokens
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    crc32,
    documents,
    make_edge_case_rows,
    generate_text,
)


def assert_manifest_matches_files(spark, token_dir):
    """Check the manifest against the ORC files as read by PyArrow and return each file's rows."""
    rows_per_file = [
        orc.read_table(path).to_pylist() for path in sorted(token_dir.glob("*.orc"))
    ]
    rows = [row for file_rows in rows_per_file for row in file_rows]
    assert rows == sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"]))
    start_offsets = accumulate((len(row["ids"]) for row in rows), initial=0)
    manifest_df = token_files.token_manifest(
        token_files.read_token_files(spark, str(token_dir))
    )
    assert values(manifest_df, "start", "doc_id", "n_tokens", "ids_crc32") == [
        (start, row["doc_id"], len(row["ids"]), crc32(row["ids"]))
        for start, row in zip(start_offsets, rows)
    ]
    return rows_per_file


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_token_ids_match_full_text_tokenization(name, kind, monkeypatch):
    monkeypatch.setattr(tokens, "_BYTES_PER_DICTIONARY", 20_000)
    monkeypatch.setattr(tokens, "_BYTES_PER_OUTPUT_BATCH", 3_000)
    monkeypatch.setattr(tokens, "_BYTES_IN_CACHE", 1_001)
    monkeypatch.setattr(tokens, "_WORDS_REMEMBERED", 4_000)
    rng = random.Random(1)
    parts = [*"    \n\t\r\x1c\x7f \u0085 　é à'ß漢🙂1.,", "'s", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += EDGE_CASE_TEXTS[1:-1]
    encoding = tokens.Encoding.from_file(name, end_id=2)
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, kind)}
    )
    encoded = pa.Table.from_batches(encoding.encode(iter([batch[:7], batch[7:]])))
    expected = Tokenizer.from_str(encoding.definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert encoded["ids"].to_pylist() == [[*tokenized.ids, 2] for tokenized in expected]
    assert encoded["doc_id"].to_pylist() == list(range(len(texts)))


def test_token_files_round_trip_all_documents_in_order(
    spark, tmp_path, encoding, ids_of
):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(
        documents(spark, make_edge_case_rows()), path, encoding
    )
    tokens_df = token_files.read_token_files(spark, path)
    expected = [
        {"doc_id": row["doc_id"], "ids": ids_of(row["text"])}
        for row in make_edge_case_rows()
    ]
    assert_same_rows(tokens_df.drop("n_tokens"), expected)
    assert_manifest_matches_files(spark, tmp_path / "tokens")

    with pytest.raises(AnalysisException, match="exists"):
        token_files.write_token_files(documents(spark, []), path, encoding)


def test_skewed_doc_id_with_duplicates_is_split_across_files(
    spark, tmp_path, encoding, ids_of
):
    texts = [
        text
        for n in range(150)
        for text in (generate_text(n, 1 + n % 9), "copy", "copy")
    ]
    docs_df = documents(spark, [{"doc_id": 7, "text": text} for text in texts])
    layout = token_files.FileLayout(rows_per_file=50)
    token_files.write_token_files(docs_df, str(tmp_path / "t"), encoding, layout)
    files = assert_manifest_matches_files(spark, tmp_path / "t")
    duplicate_counts = [
        [row["ids"] for row in file_rows].count(ids_of("copy")) for file_rows in files
    ]
    assert max(duplicate_counts) < sum(duplicate_counts) == 300


def test_start_offsets_are_correct_across_input_splits(spark, tmp_path, encoding):
    docs_df = spark.range(30_000).selectExpr("id AS doc_id", "sha1(string(id)) AS text")
    layout = token_files.FileLayout(stripe_bytes=2**16, compression="none")
    token_files.write_token_files(docs_df, str(tmp_path / "t"), encoding, layout)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert_manifest_matches_files(spark, tmp_path / "t")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_point_lookup_skips_stripes_and_row_groups(spark, tmp_path, encoding):
    docs_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha1(string(id)) AS text"
    )
    layout = token_files.FileLayout(
        stripe_bytes=2**16, rows_per_group=1000, compression="none"
    )
    token_files.write_token_files(
        docs_df.repartition(3), str(tmp_path / "t"), encoding, layout
    )
    files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("t/*.orc"))]
    assert sum(file.nstripes for file in files) > len(files)
    stored_doc_ids = [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ]
    assert stored_doc_ids == list(range(0, 40_000, 2))

    def count_scanned_rows(doc_id):
        lookup_df = token_files.read_token_files(spark, str(tmp_path / "t")).filter(
            f"doc_id = {doc_id}"
        )
        assert len(lookup_df.collect()) == 1 - doc_id % 2
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 1 <= count_scanned_rows(20_500) <= 1000
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(20_501) == 0


def test_empty_input_returns_empty_manifest(spark, tmp_path, encoding):
    token_files.write_token_files(documents(spark, []), str(tmp_path / "t"), encoding)
    tokens_df = token_files.read_token_files(spark, str(tmp_path / "t"))
    assert token_files.token_manifest(tokens_df).isEmpty()
