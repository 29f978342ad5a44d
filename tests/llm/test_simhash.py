"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from civicspark.llm import queries, simhash
from civicspark.llm.components import connected_components
from civicspark.schemas import LONG, columns
from tests.datasets import read_rows
from tests.helpers import assert_same_rows, make_df, values
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 4)
    )
    docs_with_ids = [
        (row["doc_id"], fp)
        for row, fp in zip(rows, fingerprints)
        if row["doc_id"] is not None
    ]
    canonical_ids = [
        min(
            (
                doc_id
                for doc_id, other_fp in docs_with_ids
                if other_fp in components[fp]
            ),
            default=None,
        )
        for fp in fingerprints
    ]
    return list(zip((row["doc_id"] for row in rows), fingerprints, canonical_ids))


def get_component_roots(components):
    return sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


@pytest.mark.parametrize(
    ("distance", "chunk_size"), [(1, 256), (4, 256), (4, 4), (7, 16)]
)
def test_edges_connect_all_pairs_within_hamming_distance(spark, distance, chunk_size):
    rng, fingerprints = random.Random(distance), set()
    for i in range(300):
        base = rng.getrandbits(64) if i else 0
        flip_counts = [0, distance, distance + 1] if i > 1 else [3] * 150
        fingerprints |= {
            to_signed_int64(base ^ sum(1 << bit for bit in rng.sample(range(64), n)))
            for n in flip_counts
        }
    fingerprints_df = make_df(
        spark, columns(fingerprint=LONG), [{"fingerprint": fp} for fp in fingerprints]
    )
    roots_df = connected_components(
        simhash.near_duplicate_edges(fingerprints_df, distance, chunk_size)
    )
    expected = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    assert values(roots_df, "node", "root") == get_component_roots(expected)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    dense_df = spark.range(2048).toDF("fingerprint")
    assert simhash.near_duplicate_edges(dense_df, 4).count() < 10 * 2048


def test_connected_components_resolves_long_chains_and_hubs_to_roots(spark):
    chain = random.Random(1).sample(range(1000), 100)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(2000, 2300))]
    rows = [{"node": max(edge), "root": min(edge)} for edge in edges * 2]
    roots_df = connected_components(make_df(spark, columns(node=LONG, root=LONG), rows))
    assert values(roots_df, "node", "root") == get_component_roots(
        find_connected_components(sum(edges, ()), edges)
    )


def test_keeps_first_row_of_each_duplicate_group(spark):
    long_text = generate_text("edited", 5000)
    near_duplicates = [
        long_text,
        long_text.replace("b", "B").replace(" ", "\n "),
        long_text + " more",
    ]
    rows = make_edge_case_rows() + [
        {"doc_id": 9 - n, "text": text} for n, text in enumerate(near_duplicates)
    ]
    docs_df = documents(spark, rows)
    groups_df = simhash.near_duplicate_groups(docs_df)
    expected = [
        (doc_id, to_signed_int64(fp), canonical_id)
        for doc_id, fp, canonical_id in reference_duplicate_groups(rows)
    ]
    assert_same_rows(groups_df, [dict(zip(groups_df.columns, row)) for row in expected])

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [None, -5, -5, 7, 1000, *range(1003, 1009)]
    assert values(deduped_df, "doc_id", "key") == [
        (doc_id, "extra") for doc_id in expected
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_formats_fingerprints_as_hex(spark, small_folder):
    result_df = queries.near_duplicates(spark, small_folder)
    groups = reference_duplicate_groups(read_rows(small_folder, "documents"))
    expected = [
        (doc_id, f"{fp:016x}", canonical_id) for doc_id, fp, canonical_id in groups
    ]
    assert values(result_df, *result_df.columns) == expected
