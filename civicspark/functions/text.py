"""Text normalization and matching."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    trim,
    upper,
    url_encode,
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes U+0020."""
    return regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def normalize_label(text: Column | str, if_null: str | None = None) -> Column:
    """Strip and uppercase the text so that variants of the same label compare equal."""
    normalized = upper(strip(text))
    return normalized if if_null is None else coalesce(normalized, lit(if_null))


def clean_label(text: Column | str) -> Column:
    """Apply ``normalize_label`` and convert blank strings to null."""
    return nullif(normalize_label(text), lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return coalesce(nullif(text, lit("")), lit(default))


def single_line(text: Column | str) -> Column:
    """Trim the text and collapse whitespace runs to a single space. Null becomes ``''``."""
    return coalesce(trim(regexp_replace(text, r"(?U)\s+", " ")), lit(""))


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any term. Use on stored columns or cheap expressions."""
    return reduce(or_, [text.contains(term) for term in terms], lit(False))


def contains_any_single_eval(text: Column, terms: Iterable[str]) -> Column:
    """Like ``contains_any``, but evaluates ``text`` only once. Use on expensive expressions."""
    return text.rlike("|".join(map(re.escape, terms)))


def joined_set(values: Column) -> Column:
    """Join an array's distinct non-empty values into a sorted, comma-separated string."""
    sorted_values = sort_array(array_distinct(array_remove(values, "")))
    return coalesce(array_join(sorted_values, ","), lit(""))


def percent_encode(text: Column | str) -> Column:
    """Percent-encode a URL component, escaping all but ASCII letters, digits and ``-_.!~*'()``."""
    # url_encode uses form encoding, which differs from component encoding for these six characters.
    replacements = {
        "+": "%20",
        "%21": "!",
        "%7E": "~",
        "%27": "'",
        "%28": "(",
        "%29": ")",
    }
    encoded = url_encode(text)
    for old, new in replacements.items():
        encoded = replace(encoded, lit(old), lit(new))
    return encoded
