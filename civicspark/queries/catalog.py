"""Discover the built-in queries and look them up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from civicspark.queries import (
    areas,
    incidents,
    loads,
    marts,
    news,
    operations,
    requests,
    resolution,
    risk,
    scenarios,
    streams,
)

MODULES = (
    marts,
    requests,
    incidents,
    areas,
    news,
    loads,
    streams,
    risk,
    resolution,
    scenarios,
    operations,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions that take ``spark`` and ``folder`` first, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
