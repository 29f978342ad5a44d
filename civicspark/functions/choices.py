"""Build ``CASE WHEN`` and map lookup expressions from small rule tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default``."""
    (condition, value), *rest = rules
    case_expr = when(condition, value)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def lookup(
    key: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``key`` in a literal map, returning ``default`` for a null or missing key."""
    map_expr = create_map(*[lit(part) for entry in mapping.items() for part in entry])
    return coalesce(try_element_at(map_expr, key), lit(default))
