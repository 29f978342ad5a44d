"""Shared CLI arguments and output helpers."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame

from civicspark.days import DayRange

PREVIEW_ROWS = 50


def option(name: str, text: str, **kwargs: Any) -> Callable[[ArgumentParser], object]:
    """Return a function that adds an argument to a parser, passing ``kwargs`` to ``argparse``."""
    return lambda parser: parser.add_argument(name, help=text, **kwargs)


def day_range(text: str) -> DayRange:
    """Parse a single date or an inclusive ``FIRST..LAST`` range."""
    first, _, last = text.partition("..")
    try:
        return DayRange(date.fromisoformat(first), date.fromisoformat(last or first))
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def moment(text: str) -> datetime:
    """Parse an ISO date, ISO timestamp or ``now`` as naive UTC. Naive input is assumed UTC."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def write_or_show(df: DataFrame, output: str | None = None) -> None:
    """Write the DataFrame to a new Parquet directory, or print a preview if ``output`` is unset."""
    if output:
        df.write.mode("errorifexists").parquet(output)
    else:
        df.show(PREVIEW_ROWS, truncate=60)


WAREHOUSE = option("warehouse", "root folder of the warehouse")
INBOX = option("inbox", "folder of the input tables, each as <name>.parquet")
DAYS = option(
    "--days", "only this day, or FIRST..LAST with both included", type=day_range
)
OUTPUT = option(
    "--output", "write all rows to this new Parquet folder instead of printing some"
)
NOW = option(
    "--now", "run as of this ISO time, not the clock's", type=moment, default="now"
)
MASTER = option("--master", "Spark master; leave it out under spark-submit")
