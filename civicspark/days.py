"""Date ranges used to scope table loads and reports."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from civicspark import schemas
from civicspark.operators.relational import create_literal_frame


@dataclass(frozen=True)
class DayRange:
    """A non-empty range of UTC dates from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the first day {self.first} is after the last day {self.last}"
            )

    @classmethod
    def half_open(cls, start: date, end: date) -> DayRange:
        """Create a range from ``start`` (inclusive) to ``end`` (exclusive)."""
        return cls(start, end - timedelta(days=1))

    @classmethod
    def ending(cls, last: date, num_days: int) -> DayRange:
        """Create a range of ``num_days`` days ending on ``last``."""
        return cls(last - timedelta(days=num_days - 1), last)

    def covers(self, day: Column | str) -> Column:
        """Return a predicate for dates in the range. On a partition column it enables pruning."""
        return (col(day) if isinstance(day, str) else day).between(
            self.first, self.last
        )

    def __iter__(self) -> Iterator[date]:
        return map(
            date.fromordinal, range(self.first.toordinal(), self.last.toordinal() + 1)
        )

    def __str__(self) -> str:
        return f"{self.first}_to_{self.last}"


def distinct_days(df: DataFrame, day: Column | str) -> set[date | None]:
    """Collect the distinct values of a date column. Low cardinality keeps the result small."""
    return {row[0] for row in df.select(day).distinct().collect()}


def days_to_df(spark: SparkSession, days: Iterable[date | None]) -> DataFrame:
    """Create a DataFrame with a single ``day`` column from the given dates."""
    return create_literal_frame(spark, [{"day": day} for day in days], schemas.DAYS)
