"""Lexicon-based toxicity scoring with fuzzy matching and context features.

Every word of a text is matched against the lexicon by ``fuzzy_terms``. A hit is a mention if it is
quoted or closely follows a word such as "called", and is targeted (``aimed``) if a word such as
"you" is nearby. A small logistic regression combines features for direct uses, their misspelled
and targeted subsets, and mentions.

Clear obfuscation, such as a masked or doubled letter, counts as an exact match. Any other edit of a
short term or a stem often yields an ordinary word, so these ambiguous hits have their own weight.

The lexicon is learned from labelled texts, so it covers their languages, and can be seeded. It
contains whole words, plus stems such as ``idiot*`` for words with many inflections.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    greatest,
    left,
    lit,
    tanh,
)

from civicspark.llm.fuzzy_terms import ANY_ENDING, NO_TERM, TermMatcher
from civicspark.llm.texts import code_points, iter_values, slices_by_size, sanitize_text
from civicspark.llm.training import labelled_sample, sigmoid
from civicspark.session import materialize

THRESHOLD = 0.5

# Cues for reported speech or discussion of a word, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says called calls wrote quoted quote word words term slur insult"
    " sagte nannte schrieb zitat wort begriff"
    " dit traité écrit citation mot terme insulte"
    " dijo llamó escribió cita palabra término insulto".split()
)

# Second-person words in the same languages, excluding those with another meaning in any of them.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself"
    " dich dir dein deine bist euch"
    " tu toi vous votre"
    " tú eres usted ustedes".split()
)

# A single-line span in double, low, angled or single quotation marks.
_QUOTATION = re.compile(
    r'"[^"\n]*"|[“„][^“”„\n]*[“”]|«[^«»\n]*»|»[^«»\n]*«|(?<!\w)[\'‘][^\'‘’\n]*[\'’](?!\w)'
)

# Symbols used inside a word to obfuscate it.
_MASK_CODE_POINTS = [ord(char) for char in "*@$!"]
_LOOKALIKES = str.maketrans("v", "u")

# Terms up to this length are within a small edit distance of many ordinary words.
_SHORT_TERM_LENGTH = 4

# Priors for the intercept and feature weights, and the regularization strength.
_PRIOR_WEIGHTS = (-3.0, 5.0, -0.5, 2.0, 0.5, 2.5)
_PRIOR_STRENGTH = 0.5

# The toxic fraction of texts containing a true term, and the prior odds that a word is a term.
_TERM_PRECISION = 0.95
_TERM_ODDS = 1e-4
_MAX_TERM_LENGTH = 64

# A stem also matches unseen words, so it requires several word forms and high precision.
_STEM_LENGTHS = range(4, 10)
_STEM_FORMS = 3
_STEM_PRECISION = 0.8

_BYTES_PER_SLICE = 2**19

_SCAN_SCHEMA = (
    "id bigint, evidence array<double>, hits array<struct<"
    "word: string, term: string, edits: int, mentioned: boolean, aimed: boolean>>"
)


class Hit(NamedTuple):
    """An exact or fuzzy match between a word and a lexicon term."""

    word: str
    term: str
    edits: int
    mentioned: bool
    aimed: bool


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon mapping lowercase terms to confidences, with matching and scoring parameters.

    ``harmless`` is an allowlist of words that only resemble a term or share a stem. A whole-word
    term allows one edit per ``edit_lengths`` threshold it reaches, and a stem one per threshold it
    exceeds. An adjacent transposition is one edit. Context cues apply within ``window`` words.
    """

    terms: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    weights: tuple[float, ...] = _PRIOR_WEIGHTS
    edit_lengths: tuple[int, ...] = (4, 12)
    window: int = 4

    def allowed_edits(self, term: str) -> int:
        """Return the maximum edit distance at which a word still matches ``term``."""
        return sum(len(term) >= n for n in self.edit_lengths)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    seed_terms: Iterable[str] = (),
    max_examples: int = 40_000,
) -> ToxicityModel:
    """Learn the lexicon, allowlist and weights from a bounded labelled sample.

    ``labelled_sample`` selects the training texts. If there are none, the model uses the seed terms
    and prior weights. The lexicon and allowlist have no size cap, since the sample bounds them.
    """
    sample = labelled_sample(docs, labels, label_col, max_examples)
    texts = materialize(sample.select(col("label").cast("long").alias("id"), "text"))
    seeds = dict.fromkeys((term.lower() for term in seed_terms if term), 1.0)
    model = ToxicityModel(_learn_terms(texts) | seeds)
    model = replace(model, harmless=_learn_harmless_words(_scan(texts, model)))
    return replace(model, weights=_fit_weights(_scan(texts, model)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``hits`` for every row, without a shuffle.

    Texts with no hits, including null and empty ones, get the model's base rate.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    intercept, *weights = model.weights
    weighted_features = (
        weight * col("evidence")[i] for i, weight in enumerate(weights)
    )
    score = _sigmoid(sum(weighted_features, lit(intercept)))
    predicted = (score >= threshold).cast("int")
    return _scan(texts, model).select(
        col("id").alias("doc_id"),
        score.alias("score"),
        predicted.alias("predicted"),
        "hits",
    )


class _Words:
    """The lowercased words of a batch of texts, stored as offsets into one string."""

    def __init__(self, texts: Iterable[str]) -> None:
        lowered = [text.lower() for text in texts]
        self.text = "\n".join(lowered)
        self.points = code_points(self.text)
        in_word = np.char.isalnum(self.points.view("U1"))
        gaps = 1 + np.flatnonzero(in_word[:-2] & in_word[2:] & ~in_word[1:-1])
        in_word[gaps[np.isin(self.points[gaps], _MASK_CODE_POINTS)]] = True
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in lowered)])
        self.first_words = np.searchsorted(self.starts, self.text_starts)

    def between(self, start_idx: int, end_idx: int) -> list[str]:
        """Return the words from ``start_idx`` (inclusive) to ``end_idx`` (exclusive)."""
        spans = zip(
            self.starts[start_idx:end_idx].tolist(),
            self.ends[start_idx:end_idx].tolist(),
        )
        return [self.text[start:end] for start, end in spans]


def _scan(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    return texts.mapInArrow(partial(_scan_batches, model), _SCAN_SCHEMA)


def _scan_batches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    terms = sorted(model.terms, key=lambda term: (-model.terms[term], term))
    max_edits = [model.allowed_edits(term) for term in terms]
    strict_edits = [
        0 if _is_short_or_stem(term) else n for term, n in zip(terms, max_edits)
    ]
    matchers = [
        TermMatcher(terms, edits, swaps=True) for edits in (max_edits, strict_edits)
    ]
    field_types = pa.string(), pa.string(), pa.int32(), pa.bool_(), pa.bool_()
    hit_type = pa.list_(pa.struct(zip(Hit._fields, field_types)))
    for batch in batches:
        for rows in slices_by_size(batch["text"], _BYTES_PER_SLICE):
            words = _Words(iter_values(batch["text"][rows]))
            hits = list(_hits_by_text(words, matchers, terms, model))
            evidence = [_evidence_features(text_hits, model) for text_hits in hits]
            columns = {"evidence": evidence, "hits": pa.array(hits, hit_type)}
            yield pa.record_batch({"id": batch["id"][rows]} | columns)


def _hits_by_text(
    words: _Words, matchers: list[TermMatcher], terms: list[str], model: ToxicityModel
) -> Iterator[list[Hit]]:
    lenient, strict = matchers
    edits, term_ids = lenient.match(words.points, words.starts, words.ends)
    hit_idx = np.flatnonzero(term_ids != NO_TERM)
    # Prefer strict matches: a misspelled long term is often equally close to its own stem,
    # which would make the hit ambiguous.
    strict_edits, strict_ids = strict.match(
        words.points, words.starts[hit_idx], words.ends[hit_idx]
    )
    mask = strict_ids != NO_TERM
    edits[hit_idx[mask]], term_ids[hit_idx[mask]] = strict_edits[mask], strict_ids[mask]
    for i, positions in enumerate(
        np.split(hit_idx, np.searchsorted(hit_idx, words.first_words[1:-1]))
    ):
        if not len(positions):
            yield []
            continue
        start, end = words.first_words[i : i + 2]
        quotations = _QUOTATION.finditer(words.text, *words.text_starts[i : i + 2])
        quote_offsets = [
            offset for quotation in quotations for offset in quotation.span()
        ]
        quoted = (
            np.searchsorted(quote_offsets, words.starts[positions], side="right") % 2
        )
        hits = []
        for pos, in_quotes in zip(positions.tolist(), quoted.tolist()):
            before = words.between(max(start, pos - model.window), pos)
            word, *after = words.between(pos, min(end, pos + 1 + model.window))
            term = terms[term_ids[pos]]
            if word == term or word not in model.harmless:
                targeted = not in_quotes and not SECOND_PERSON_WORDS.isdisjoint(
                    before + after
                )
                reported = not targeted and not REPORTING_WORDS.isdisjoint(before)
                hits.append(
                    Hit(
                        word,
                        term,
                        int(edits[pos]),
                        bool(in_quotes or reported),
                        targeted,
                    )
                )
        yield hits


def _is_short_or_stem(term: str) -> bool:
    return len(term) <= _SHORT_TERM_LENGTH or term.endswith(ANY_ENDING)


def _is_ambiguous(hit: Hit) -> bool:
    return hit.edits > 0 and _is_short_or_stem(hit.term) and not _is_obfuscated(hit)


def _is_obfuscated(hit: Hit) -> bool:
    """Return whether the word uses a symbol, a digit, or doubled, swapped or lookalike letters."""
    word = hit.word.translate(_LOOKALIKES)
    term = hit.term.translate(_LOOKALIKES)
    letters = term.removesuffix(ANY_ENDING)
    candidates = (
        [word] if letters == term else [word[: len(letters)], word[: len(letters) + 1]]
    )
    doubled_variants = {letters[: n + 1] + letters[n:] for n in range(len(letters))}
    return any(
        candidate in doubled_variants
        or sorted(candidate) == sorted(letters)
        or not all(char.isalpha() or char in letters for char in candidate)
        for candidate in candidates
    )


def _evidence_features(hits: list[Hit], model: ToxicityModel) -> list[float]:
    """Return features for direct, misspelled (incremental), targeted, mentioned, ambiguous hits."""

    def log_count(subset: Iterable[Hit]) -> float:
        return math.log1p(sum(model.terms[hit.term] for hit in subset))

    unambiguous = [hit for hit in hits if not _is_ambiguous(hit)]
    direct = [hit for hit in unambiguous if not hit.mentioned]
    return [
        log_count(direct),
        log_count(direct)
        - log_count(hit for hit in direct if not hit.edits or _is_obfuscated(hit)),
        log_count(hit for hit in direct if hit.aimed),
        log_count(hit for hit in unambiguous if hit.mentioned),
        log_count(hit for hit in hits if not hit.mentioned) - log_count(direct),
    ]


def _learn_terms(texts: DataFrame) -> dict[str, float]:
    """Map words and stems to their posterior probability of being a term, where it exceeds 0.5.

    Toxic occurrences are deduplicated by their neighbouring words, so that a heavily duplicated
    text does not turn all of its words into terms.
    """
    occurrences = texts.mapInArrow(
        _extract_word_occurrences, "word string, neighbours string, clean bigint"
    )
    counts = materialize(
        occurrences.groupBy("word").agg(
            count_distinct("neighbours").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    toxic, clean = counts.select(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or (base_rate := toxic / (toxic + clean)) >= _TERM_PRECISION:
        return {}
    log_odds = (
        math.log(_TERM_ODDS)
        + col("toxic") * math.log(_TERM_PRECISION / base_rate)
        + col("clean") * math.log((1 - _TERM_PRECISION) / (1 - base_rate))
    )
    likely_terms = counts.unionByName(_stems(counts)).filter(log_odds > 0)
    return dict(likely_terms.select("word", _sigmoid(log_odds)).collect())


def _stems(counts: DataFrame) -> DataFrame:
    length = col("length")
    toxic = col("toxic")
    clean = col("clean")
    has_min_forms = count_if(toxic > 0) >= _STEM_FORMS
    return (
        counts.withColumn("length", explode(lit(list(_STEM_LENGTHS))))
        .filter(length <= F.length("word"))
        .groupBy(concat(left("word", length), lit(ANY_ENDING)).alias("word"))
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            has_min_forms.alias("varied"),
        )
        .filter(col("varied") & (toxic >= _STEM_PRECISION * (toxic + clean)))
        .drop("varied")
    )


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract one occurrence per word and text, with its neighbours if the text is toxic."""
    schema = pa.schema(
        {"word": pa.string(), "neighbours": pa.string(), "clean": pa.int64()}
    )
    for batch in batches:
        for rows in slices_by_size(batch["text"], _BYTES_PER_SLICE):
            words, clean, toxic = (
                _Words(iter_values(batch["text"][rows])),
                Counter(),
                set(),
            )
            for i, label in enumerate(iter_values(batch["id"][rows])):
                text_words = words.between(*words.first_words[i : i + 2])
                if label:
                    neighbours = map(
                        " ".join, zip(["", *text_words], [*text_words[1:], ""])
                    )
                    toxic.update(dict(zip(text_words, neighbours)).items())
                else:
                    clean.update(set(text_words))
            records = [(*pair, 0) for pair in toxic] + [
                (w, None, n) for w, n in clean.items()
            ]
            valid_records = [
                record for record in records if len(record[0]) <= _MAX_TERM_LENGTH
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(valid_records, pa.struct(schema))
            )


def _learn_harmless_words(scanned: DataFrame) -> frozenset[str]:
    """Return inexact matches found in multiple clean texts, and in more clean than toxic texts.

    Words seen only once remain hits, so the weights reflect the false positive rate on new words.
    """
    inexact_words = F.filter("hits", lambda hit: hit["word"] != hit["term"])["word"]
    counts = (
        scanned.select("id", explode(array_distinct(inexact_words)).alias("word"))
        .groupBy("word")
        .agg(F.sum("id").alias("toxic"), F.sum(1 - col("id")).alias("clean"))
    )
    harmless = counts.filter(col("clean") > greatest("toxic", lit(1)))
    return frozenset(row.word for row in harmless.select("word").collect())


def _fit_weights(scanned: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression regularized towards the prior weights, by damped Newton steps."""
    rows = scanned.groupBy("evidence", "id").count().orderBy("evidence", "id").collect()
    prior = weights = np.array(_PRIOR_WEIGHTS)
    features = np.array([[1.0, *row.evidence] for row in rows]).reshape(-1, len(prior))
    labels, counts = (np.array([row[name] for row in rows]) for name in ("id", "count"))
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        weights = weights - step / max(1.0, np.linalg.norm(step))
    return tuple(weights.tolist())


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(0.5 * log_odds)
