"""Queries for news items and tickers from the polled RSS feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators import headlines
from civicspark.sources.inputs import read_documents


def news_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items from every poll, with cleaned titles and ISO dates."""
    return headlines.news_items(read_documents(spark, folder, "news_feeds"))


def relevant_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the general feed to city public safety items and tag each with a borough."""
    items = headlines.secondary_items(read_documents(spark, folder, "news_feeds"))
    return headlines.relevant_headlines(items)


def headline_digest(spark: SparkSession, folder: str, limit: int = 12) -> DataFrame:
    """Build a ticker of deduplicated headlines for each poll."""
    return headlines.headline_digest(read_documents(spark, folder, "news_feeds"), limit)
