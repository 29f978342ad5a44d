"""Test language identification against a reference implementation and on a holdout set."""

import zlib
from collections import Counter
from statistics import fmean

import pytest

from civicspark.llm import language, queries
from tests.datasets import read_rows
from tests.helpers import assert_same_rows, records, values
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

TRAINING_ROWS = [
    {
        "text": "The quick brown fox jumps over the lazy dog, and then it sleeps.",
        "lang": "en",
    },
    {"text": "Der schnelle braune Fuchs springt über den faulen Hund.", "lang": "de"},
    {"text": "Быстрая бурая лиса прыгает через ленивую собаку.", "lang": "ru"},
    {"text": "a text whose language is unknown", "lang": None},
    {"text": None, "lang": "silent"},
]


def profile(texts, size):
    ngram_counts = Counter()
    for text in texts:
        words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        padded = f" {' '.join(words)} " if words else ""
        ngram_counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


def test_predicts_nearest_profile_by_out_of_place_distance(spark):
    reference_profiles = {
        row["lang"]: profile([row["text"]], 60) for row in TRAINING_ROWS[:3]
    }

    def predict_language(text):
        text_profile = profile([text], 25)
        if not text_profile:
            return {"lang_pred": "und", "score": 0.0}
        distance, lang = min(
            (
                sum(
                    abs(ngrams.index(g) - rank) if g in ngrams else 60
                    for rank, g in enumerate(text_profile)
                ),
                lang,
            )
            for lang, ngrams in reference_profiles.items()
        )
        return {"lang_pred": lang, "score": 1 - distance / (60 * len(text_profile))}

    rows = make_edge_case_rows() + [
        {"doc_id": n, "text": t} for n, t in enumerate(["the dog", "лиса", "漢"])
    ]
    profiles = language.learn_profiles(documents(spark, TRAINING_ROWS), size=60)
    actual = language.identify_languages(documents(spark, rows), profiles, text_size=25)
    assert_same_rows(
        actual,
        [{"doc_id": row["doc_id"]} | predict_language(row["text"]) for row in rows],
    )


def test_language_is_undetermined_without_training_data(spark):
    profiles = language.learn_profiles(documents(spark, []))
    assert language.identify_languages(documents(spark, []), profiles).isEmpty()
    actual = language.identify_languages(documents(spark, [generate_text(1)]), profiles)
    assert values(actual, "lang_pred", "score") == [("und", 0.0)]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        language.learn_profiles(documents(spark, TRAINING_ROWS))


def test_holdout_accuracy_exceeds_98_percent(spark, corpus_folder):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(corpus_folder, "documents")
    }
    rows = records(queries.document_languages(spark, corpus_folder))
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert values(rows, "doc_id", "held_out") == expected_split
    assert (
        fmean(r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"])
        > 0.98
    )
