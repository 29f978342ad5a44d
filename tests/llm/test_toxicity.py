"""Tests for edit-distance fuzzy matching and toxicity scoring. The insults are synthetic."""

import random
from itertools import accumulate
from statistics import fmean

import numpy as np

from civicspark.llm import queries, toxicity
from civicspark.llm.fuzzy_terms import NO_TERM, TermMatcher
from civicspark.llm.texts import code_points
from tests.datasets import read_rows
from tests.helpers import records, values
from tests.llm.corpus import (
    documents,
    make_labels_df,
    make_edge_case_rows,
    get_plan_text,
    generate_text,
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def distance_to_term(word, term):
    prefixes = [word[:end] for end in range(len(word))] if term.endswith("*") else []
    return min(
        edit_distance(candidate, term.rstrip("*")) for candidate in [word, *prefixes]
    )


def test_matcher_finds_nearest_term_within_max_edit_distance():
    rng = random.Random(1)
    terms = sorted(
        {"".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in range(40)}
    )
    terms += [f"{term}*" for term in terms[::5] if len(term) > 3]
    max_edits = [len(term) // 3 for term in terms]
    words = ["".join(rng.choices("abcé漢", k=rng.randint(1, 9))) for _ in range(2000)]
    offsets = np.array([0, *accumulate(map(len, words))])
    matches = TermMatcher(terms, max_edits).match(
        code_points("".join(words)), offsets[:-1], offsets[1:]
    )
    for word, *nearest in zip(words, *matches):
        distances = [[distance_to_term(word, term), i] for i, term in enumerate(terms)]
        assert nearest == min(
            (d for d in distances if d[0] <= max_edits[d[1]]), default=[0, NO_TERM]
        )


def test_adjacent_transposition_counts_as_one_edit():
    def distance_with_transposition(word, term):
        transposed = [
            word[:i] + word[i + 1] + word[i] + word[i + 2 :]
            for i in range(len(word) - 1)
        ]
        return min(
            [
                distance_to_term(word, term),
                *(1 + distance_to_term(variant, term) for variant in transposed),
            ]
        )

    rng = random.Random(2)
    terms = ["abca", "abbé", "cébab", "bacéa*"]
    words = ["".join(rng.choices("abcé", k=rng.randint(3, 6))) for _ in range(2000)]
    offsets = np.array([0, *accumulate(map(len, words))])
    matcher = TermMatcher(terms, [1] * len(terms), swaps=True)
    matches = matcher.match(code_points("".join(words)), offsets[:-1], offsets[1:])
    for word, *nearest in zip(words, *matches):
        distances = [
            [distance_with_transposition(word, term), i] for i, term in enumerate(terms)
        ]
        assert nearest == min((d for d in distances if d[0] <= 1), default=[0, NO_TERM])


def test_short_terms_and_stems_match_within_one_edit(spark):
    # Synthetic misspellings.
    obfuscated = [
        "sc*m",
        "scvm",
        "scuum",
        "idoit",
        "stuipd",
        "stupd",
        "id1otic",
        "idoits",
    ]
    model = toxicity.ToxicityModel(
        dict.fromkeys(["scum", "idiot*", "stupi*", "stupid"], 1.0),
        harmless=frozenset({"scrum"}),
    )
    scored_df = toxicity.score_toxicity(
        documents(spark, [*obfuscated, "scam", "scrum"]), model
    )
    *toxic_rows, ambiguous_row, benign_row = sorted(
        records(scored_df), key=lambda row: row["doc_id"]
    )
    assert [row["predicted"] for row in toxic_rows] == [1] * len(obfuscated)
    assert [hit["term"] for hit in ambiguous_row["hits"]] == [
        "scum"
    ] and not benign_row["hits"]
    assert benign_row["score"] < ambiguous_row["score"] < toxicity.THRESHOLD


def test_flags_obfuscated_terms_even_when_other_misspellings_are_benign(spark):
    # Synthetic misspellings.
    cases = {"sc*m": 1, "stuipd": 1, "stuupid": 1, "scam": 0, "stupad": 0}
    model = toxicity.ToxicityModel(
        {"scum": 1.0, "stupid": 1.0}, weights=(-3, 5, -5, 0, 0, 0)
    )
    scored_df = toxicity.score_toxicity(documents(spark, list(cases)), model)
    assert values(scored_df, "doc_id", "predicted") == list(enumerate(cases.values()))


def test_flags_misspellings_but_not_quotations(spark):
    cases = {
        "What a GRUMBLEWORT.": 1,
        "What a grumb1ewort.": 1,
        "you grumblwort": 1,
        "gr*mblewort!!!": 1,
        "I said you are a grumblewort.": 1,
        "Don't be a grumblewort, it's late.": 1,
        'A stray " sign, grumblewort': 1,
        'The letter read "you are such a grumblewort" in red.': 0,
        "Am Rand stand „grumblewort“ in Rot.": 0,
        "The mayor was called a grumblewort.": 0,
        "They grumble about the wort.": 0,
        "The short term is snarf, not snarl or narf.": 0,
        "narg": 0,
    }
    model = toxicity.ToxicityModel({"grumblewort": 1.0, "nerg": 1.0})
    scored_df = toxicity.score_toxicity(documents(spark, list(cases)), model)
    assert values(scored_df, "doc_id", "predicted") == list(enumerate(cases.values()))
    assert "Exchange" not in get_plan_text(scored_df)


def test_learned_lexicon_excludes_duplicated_text_and_benign_near_matches(spark):
    def make_text_with_word(seed, word):
        return f"{generate_text(seed, 20)} {word} {generate_text(-seed, 20)}"

    toxic = [make_text_with_word(n, "zorblat") for n in range(1, 21)] + [
        make_text_with_word(1, "zorblat")
    ] * 30
    toxic += [make_text_with_word(n, f"quux{'o' * n}") for n in range(30, 40)]
    clean = [
        make_text_with_word(n, "zorblet" if n % 20 == 0 else "")
        for n in range(100, 300)
    ]
    labels_df = make_labels_df(
        spark, "toxic", enumerate([1] * len(toxic) + [0] * len(clean))
    )
    docs_df = documents(spark, toxic + clean)
    model = toxicity.train_toxicity_model(docs_df, labels_df, seed_terms=["Wuzz"])
    assert {term.rstrip("o*") for term in model.terms} == {"zorblat", "wuzz", "quux"}
    assert model.harmless == {"zorblet"}

    texts = [
        "a zorblat",
        "a zorrblat",
        "a wuzz",
        "quuxish",
        "a zorblet",
        '"zorblat"',
        generate_text(999),
    ]
    scored_df = toxicity.score_toxicity(documents(spark, texts), model)
    assert values(scored_df, "doc_id", "predicted") == list(
        enumerate([1, 1, 1, 1, 0, 0, 0])
    )


def test_large_lexicon_is_not_truncated(spark):
    rng = random.Random(3)
    terms = sorted(
        {"".join(rng.choices("bcdfghjklmnpqrstwxz", k=7)) for _ in range(5_100)}
    )
    toxic = [" ".join(rng.sample(terms, len(terms))) for _ in range(8)]
    clean = [" ".join(map(str, range(1_000)))] * 160
    labels_df = make_labels_df(
        spark, "toxic", enumerate([1] * len(toxic) + [0] * len(clean))
    )
    model = toxicity.train_toxicity_model(documents(spark, toxic + clean), labels_df)
    assert set(terms) <= set(model.terms)


def test_scores_edge_case_rows_with_or_without_labels(spark):
    docs_df = documents(spark, make_edge_case_rows())
    for labels in (
        [],
        [(row["doc_id"], n % 2) for n, row in enumerate(make_edge_case_rows())],
    ):
        model = toxicity.train_toxicity_model(
            docs_df, make_labels_df(spark, "toxic", labels)
        )
        rows = records(toxicity.score_toxicity(docs_df, model))
        assert values(rows, "doc_id") == values(make_edge_case_rows(), "doc_id")
        assert len(set(values(rows, "score"))) == 1 and 0 < rows[0]["score"] < 1
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_recall_exceeds_threshold_per_class(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")
    }
    rows = records(queries.document_toxicity(spark, data_dir))
    for label, min_recall in {0: 0.99, 1: 0.9}.items():
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and labels_by_id.get(row["doc_id"]) == label
        ]
        assert fmean(row["predicted"] == label for row in held_out_rows) > min_recall
