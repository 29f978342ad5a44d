"""Tests for line and passage deduplication, using synthetic cases and a brute-force n-gram scan."""

import random
import re

import pytest

from civicspark.llm import repeats
from civicspark.llm.repeats import DedupConfig
from tests.helpers import records, values
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def remove_repeats_and_verify(spark, texts, config=DedupConfig()):
    """Return the deduplicated rows, asserting each text equals its input minus the removed spans."""
    results = records(repeats.remove_repeats(documents(spark, texts), config))
    rows = sorted(results, key=lambda row: row["doc_id"])
    for text, row in zip(texts, rows, strict=True):
        offsets = [
            0,
            *(span[bound] for span in row["removed"] for bound in ("start", "end")),
            len(text),
        ]
        assert offsets == sorted(offsets)
        assert row["text"] == "".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        assert row["removed_chars"] == len(text) - len(row["text"])
    return rows


def test_keeps_only_first_occurrence_of_line(spark):
    line, a, b, c = (generate_text(seed, 20) for seed in range(4))
    reformatted = "  " + line.replace("k", "K").replace(" ", " \t") + "\r"
    texts = [
        f"Notes\n{line}\n{a}\n{line}",
        f"{b}\n{reformatted}\nNotes",
        f"{line}\n\n{c}",
        line,
    ]
    rows = remove_repeats_and_verify(spark, texts)
    assert [row["text"].split() for row in rows] == [
        text.split() for text in (f"Notes {line} {a}", f"{b} Notes", c, "")
    ]
    assert (rows[0]["text"], rows[2]["text"]) == (f"Notes\n{line}\n{a}", c)
    assert {span["first_doc_id"] for row in rows for span in row["removed"]} == {0}


def test_removes_short_lines_after_first_occurrence(spark):
    lines = [generate_text(f"line {n_words}", n_words) for n_words in range(3, 20)]
    texts = [f"{generate_text(n)}\n{line}" for n, line in enumerate(lines * 2)]
    expected = texts[: len(lines)] + [
        generate_text(n) for n in range(len(lines), len(texts))
    ]
    assert [row["text"] for row in remove_repeats_and_verify(spark, texts)] == expected


def test_removes_very_short_lines_only_when_frequent_in_corpus(spark):
    rare = ["Notes"] * 3 + ["The end"] * 2
    frequent = ["Share"] * 3 + ["Read more"] * 2
    lines = [*rare, "Share", "Read more", *frequent]
    texts = [f"{generate_text(n)}\n{line}" for n, line in enumerate(lines)]
    n_unchanged = len(lines) - len(frequent)
    expected = texts[:n_unchanged] + [
        generate_text(n) for n in range(n_unchanged, len(lines))
    ]
    rows = remove_repeats_and_verify(spark, [*texts, "Yes\nNo\nYes\nNo\nNo\nNo"])
    assert [row["text"] for row in rows] == [*expected, "Yes\nNo\nYes"]


def test_empties_duplicate_documents_regardless_of_line_length(spark):
    texts = ["Hello", "Good day", "Milk\nEggs", f"Title\n{generate_text(1)}\nEnd"]
    unrelated = f"Hello\n{generate_text(2)}"
    rows = remove_repeats_and_verify(spark, [unrelated, *texts, *texts])
    assert [row["text"] for row in rows] == [unrelated, *texts] + [""] * len(texts)


def test_preserves_unique_texts_regardless_of_line_length(spark):
    texts = [
        "\n".join(generate_text(f"{n} {n_words}", n_words) for n in range(60))
        for n_words in range(1, 60)
    ]
    assert [row["text"] for row in remove_repeats_and_verify(spark, texts)] == texts


def test_detects_duplicate_passage_at_any_offset_in_line(spark):
    passages = [generate_text(f"passage {n}", 50 + n) for n in range(40)]
    contexts = [
        (generate_text(f"left {n}", 30 + n), generate_text(f"right {n}", 30))
        for n in range(80)
    ]
    texts = [
        f"{left} {passage} {right}"
        for (left, right), passage in zip(contexts, passages * 2)
    ]
    rows = remove_repeats_and_verify(spark, texts)
    assert [row["text"] for row in rows[:40]] == texts[:40]
    for (left, right), row in zip(contexts[40:], rows[40:]):
        match = re.fullmatch(f"{left}(.*){right}", row["text"])
        assert len(match[1].split()) <= 2 * 10


def test_hashing_every_ngram_matches_brute_force_scan(spark):
    rng = random.Random(1)
    phrases = [generate_text(n, 4) for n in range(12)]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(0, 12))) for _ in range(60)]
    seen, expected = set(), []
    for words in map(str.split, texts):
        removed_indices = set()
        for i in range(len(words) - 6):
            if (ngram := tuple(words[i : i + 7])) in seen:
                removed_indices.update(range(i, i + 7))
            seen.add(ngram)
        expected.append(
            " ".join(word for i, word in enumerate(words) if i not in removed_indices)
        )
    assert [
        row["text"]
        for row in remove_repeats_and_verify(spark, texts, DedupConfig(999, 7, 7))
    ] == expected


def test_preserves_edge_case_rows_and_drops_emptied_documents(spark):
    duplicate_row = {"doc_id": 2000, "text": generate_text("twice")}
    docs_df = documents(spark, [*make_edge_case_rows(), duplicate_row])
    deduped_df = repeats.deduplicate_passages(docs_df)
    assert deduped_df.columns == docs_df.columns
    rows = records(deduped_df)
    assert set(values(rows, "row", "spans")) == {("extra", "extra")}

    def get_non_repetitive_docs(rows):
        return values(
            [row for row in rows if "again" not in (row["text"] or "")],
            "doc_id",
            "text",
        )

    assert get_non_repetitive_docs(rows) == get_non_repetitive_docs(
        make_edge_case_rows()
    )
    (repetitive_text,) = (row["text"] for row in rows if "again" in (row["text"] or ""))
    assert 1 <= len(repetitive_text.split()) < 50


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).isEmpty()


def test_config_rejects_ngrams_too_short_to_cover_passage():
    with pytest.raises(ValueError, match="half"):
        DedupConfig(passage_words=50, run_words=25)
