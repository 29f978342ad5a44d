"""Test multiset fingerprints against a reference implementation and their algebraic properties."""

import hashlib
import re
import struct

import xxhash
from pyspark.sql.functions import col, concat, lit

from civicspark.llm import fingerprints
from civicspark.llm.fingerprints import (
    LANES,
    remove_paragraphs,
    fingerprint,
    add_paragraphs,
    estimate_similarity,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_plan_text,
    generate_text,
)


def reference_fingerprint(text):
    lanes = [0] * LANES
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.sha256(paragraph.encode()).digest()
        for lane in range(LANES):
            seed = xxhash.xxh64_intdigest(struct.pack("<i", lane), 42)
            signed_hash = int.from_bytes(xxhash.xxh64_digest(digest, seed), signed=True)
            lanes[lane] = (lanes[lane] + 2 * (signed_hash >> 60) + 1) % 2**16
    return lanes


def generate_lines(*seeds):
    return "\n".join(generate_text(seed, 8) for seed in seeds)


def test_fingerprints_match_reference_without_udfs_or_shuffles(spark):
    actual = fingerprints.fingerprint_documents(documents(spark, make_edge_case_rows()))
    expected = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in make_edge_case_rows()
    ]
    assert_same_rows(actual, [dict(zip(actual.columns, row)) for row in expected])
    assert not re.search("Python|Arrow|Exchange", get_plan_text(actual))
    assert fingerprints.fingerprint_documents(documents(spark, [])).isEmpty()


def test_fingerprint_ignores_order_and_blank_lines_but_not_duplicates(spark):
    texts = [
        generate_lines(1, 2, 3),
        generate_lines(3, 1) + "\n\n" + generate_lines(2) + "\n",
        generate_lines(1, 2, 3, 3),
        None,
        "",
    ]
    hex_df = documents(spark, texts).select(
        "doc_id", fingerprints.as_hex(fingerprint("text"))
    )
    original, reordered, duplicated, null, empty = (
        digest for _, digest in sorted(hex_df.collect())
    )
    assert (
        original
        == reordered
        == "".join(f"{lane:04x}" for lane in reference_fingerprint(texts[0]))
    )
    assert duplicated != original and null == empty == "0000" * LANES


def test_incremental_updates_match_full_recompute(spark):
    updated = remove_paragraphs(
        add_paragraphs(fingerprint("text"), lit(generate_lines(4, 2))),
        lit(generate_lines(1)),
    )
    (actual,) = documents(spark, [generate_lines(1, 2, 3)]).select(updated).first()
    assert actual == reference_fingerprint(generate_lines(2, 2, 3, 4))

    prefixes = ["", "open", "one\nopen", "one\n", "\n"]
    old_suffix = "ed\ntwo"
    new_suffix = "\nthree\nfo"
    original = fingerprint(concat("text", lit(old_suffix)))
    edited = fingerprints.replace_suffix(
        original, col("text"), lit(old_suffix), lit(new_suffix)
    )
    actual = dict(documents(spark, prefixes).select("text", edited).collect())
    assert actual == {
        prefix: reference_fingerprint(prefix + new_suffix) for prefix in prefixes
    }


def test_similarity_estimates_paragraph_overlap(spark):
    texts = [generate_lines(*range(start, start + 20)) for start in (0, 5, 20)] + [""]
    similarity = estimate_similarity(
        fingerprint("text"), fingerprint(lit(texts[0]))
    ).alias("alike")
    self_similarity = estimate_similarity(
        fingerprint("text"), fingerprint("text")
    ).alias("itself")
    rows = sorted(
        documents(spark, texts).select("doc_id", similarity, self_similarity).collect()
    )
    identical, overlapping, disjoint, empty = (row.alike for row in rows)
    assert (identical, empty) == (1, 0) and 0.6 < overlapping < 0.9 and disjoint < 0.25
    assert {row.itself for row in rows} == {1}


def test_group_fingerprint_aggregates_all_paragraphs(spark):
    texts = [
        ("a", generate_lines(1, 2)),
        ("a", generate_lines(3)),
        ("a", None),
        (None, generate_lines(3, 2, 1)),
    ]
    docs = documents(
        spark, [{"source": source, "text": text} for source, text in texts]
    )
    expected = reference_fingerprint(generate_lines(1, 2, 3))
    groups_df = fingerprints.fingerprint_groups(docs, "source")
    assert dict(groups_df.collect()) == {"a": expected, None: expected}
