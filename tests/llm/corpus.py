"""Small synthetic corpora for tests."""

import random
import struct
import zlib

from civicspark.operators.relational import create_literal_frame
from civicspark.schemas import LONG, TEXT, columns

# Extra input columns whose names collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "score",
    "size",
    "block",
    "fingerprint",
    "rank",
    "spans",
    "label",
    "lot",
)
DOCUMENT_SCHEMA = columns(
    doc_id=LONG,
    text=TEXT,
    lang=TEXT,
    source=TEXT,
    n_chars=LONG,
    **dict.fromkeys(COLLIDING_COLUMNS, TEXT),
)
LABEL_SCHEMA = columns(doc_id=LONG, quality=LONG, toxic=LONG)


def generate_text(seed, num_words=60):
    """Generate random words, varied enough to avoid accidental duplicate passages."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprv" for vowel in "aeiouä"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12 + 34 !",
    "İSTANBUL ǅ ß x  y \u0085 z 漢字 🙂 \x00 it's  \n\n  <|endoftext|> end ",
    "x" * 30_000,
    "again " * 3_000,
    generate_text("long", 70_000),
]


def make_edge_case_rows():
    """Build one row per edge-case text, plus a duplicate row, a duplicate ID and a null ID."""
    rows = [
        {"doc_id": 1000 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate = {
        "doc_id": -5,
        "text": generate_text("twice"),
        "source": "a",
        "lang": "xx",
    }
    conflict = duplicate | {"text": generate_text("rival")}
    return [
        *rows,
        duplicate,
        duplicate,
        conflict,
        {"doc_id": None, "text": generate_text("no id")},
    ]


def documents(spark, rows):
    """Build a three-partition documents DataFrame from dicts or texts (which get index IDs)."""
    records = [
        r if isinstance(r, dict) else {"doc_id": n, "text": r}
        for n, r in enumerate(rows)
    ]
    defaults = dict.fromkeys(COLLIDING_COLUMNS, "extra")
    return create_literal_frame(
        spark, [defaults | row for row in records], DOCUMENT_SCHEMA
    ).coalesce(3)


def make_labels_df(spark, label_col, labels):
    """Build a labels DataFrame from ``(doc_id, label)`` pairs."""
    return create_literal_frame(
        spark,
        [{"doc_id": doc_id, label_col: label} for doc_id, label in labels],
        LABEL_SCHEMA,
    )


def crc32(token_ids):
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def get_plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()
