"""Extract news items from polled RSS feeds and build a headline ticker for each poll.

Each row holds all of a poll's XML documents, so none of these transformations needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from civicspark import city
from civicspark.functions.choices import first_match
from civicspark.functions.entities import unescape, unescape_each
from civicspark.functions.text import (
    contains_any,
    contains_any_single_eval,
    single_line,
)
from civicspark.functions.times import iso_feed_date
from civicspark.sources.rss import parse_rss_items

# An item from the general feed is relevant if it contains at least one term from each list.
PLACE_TERMS = (
    "nyc",
    "new york",
    "manhattan",
    "brooklyn",
    "queens",
    "bronx",
    "staten island",
)
SAFETY_TERMS = (
    "crime",
    "nypd",
    "police",
    "arrest",
    "robbery",
    "theft",
    "assault",
    "shooting",
    "subway",
    "public safety",
)

# Keywords used to infer an item's borough. The first matching borough takes precedence.
BOROUGH_TERMS = {
    "Brooklyn": ("brooklyn",),
    "Queens": ("queens",),
    "Bronx": ("bronx",),
    "Staten Island": ("staten island",),
    "Manhattan": ("manhattan", "new york city", "nyc"),
}

LIMIT_RANGE = (3, 25)
MIN_TITLE_LENGTH = 12

# Also use the secondary feed when the primary feed has fewer usable items than this.
MIN_PRIMARY_ITEMS = 3


def primary_items(polls: DataFrame) -> DataFrame:
    """Extract items from the primary feed, decoding its double-escaped titles."""
    return _extract_items(polls, "primary", unescape(col("item.title")))


def secondary_items(polls: DataFrame) -> DataFrame:
    """Extract items from the secondary feed."""
    return _extract_items(polls, "secondary", col("item.title"))


def news_items(polls: DataFrame) -> DataFrame:
    """Return one row per item from both feeds, with single-line text and an ISO date."""
    return primary_items(polls).unionByName(secondary_items(polls))


def relevant_headlines(items: DataFrame) -> DataFrame:
    """Filter to items about public safety in the city and tag each with a borough."""
    title = col("title")
    text = _search_text(col("title"), col("description"))
    return items.filter(_is_relevant(title, text)).select(
        "poll_id", "item_no", title, "url", _infer_borough(text).alias("borough")
    )


def headline_digest(polls: DataFrame, limit: int = 12) -> DataFrame:
    """Build each poll's ticker of up to ``limit`` deduplicated headlines, one row per slot.

    The primary feed needs no relevance filter. If it has too few items, relevant secondary items
    are appended. A poll with no candidates yields slot 0, a placeholder for static fallback text.
    """
    limit = min(max(limit, LIMIT_RANGE[0]), LIMIT_RANGE[1])
    primary = col("primary")
    secondary = col("secondary")
    candidates = col("candidates")
    needs_secondary = size(primary) < MIN_PRIMARY_ITEMS
    poll_candidates = (
        polls.withColumn(
            "primary", F.slice(parse_rss_items(col("primary_xml")), 1, 4 * limit)
        )
        .withColumn("titles", unescape_each(primary.title))
        .withColumn("primary", _primary_candidates(primary, col("titles"), 2 * limit))
        .withColumn(
            "secondary", parse_rss_items(when(needs_secondary, col("secondary_xml")))
        )
        .withColumn(
            "secondary", _secondary_candidates(F.slice(secondary, 1, 2 * limit), limit)
        )
        .withColumn("candidates", concat(primary, secondary))
    )

    deduplicated_items = F.filter(
        candidates,
        lambda item, index: array_position(candidates.key, item.key) == index + 1,
    )
    feed_names = [when(size(feed) > 0, feed) for feed in ("primary", "secondary")]
    digests = poll_candidates.select(
        "poll_id",
        when(size(candidates) > 0, concat_ws("+", *feed_names))
        .otherwise("static-fallback")
        .alias("digest_source"),
        F.slice(deduplicated_items, 1, limit).alias("items"),
    )

    lines = transform("items.title", lambda title: concat(lit("LATEST: "), title))
    ticker = when(size("items") > 0, array_join(lines, " \N{MIDDLE DOT} "))
    slots = digests.withColumn("ticker_text", ticker).select(
        "*", posexplode_outer("items").alias("index", "item")
    )
    return slots.select(
        "poll_id",
        zeroifnull(col("index") + 1).cast("long").alias("slot"),
        "digest_source",
        "item.title",
        col("item.link").alias("url"),
        iso_feed_date(col("item.pubDate")).alias("published_at"),
        _infer_borough(col("item.text")).alias("borough"),
        "ticker_text",
    )


def _extract_items(polls: DataFrame, feed: str, title: Column) -> DataFrame:
    items = posexplode(parse_rss_items(col(f"{feed}_xml"))).alias("index", "item")
    return polls.select("poll_id", items).select(
        "poll_id",
        lit(feed).alias("feed"),
        (col("index") + 1).cast("long").alias("item_no"),
        single_line(title).alias("title"),
        single_line("item.description").alias("description"),
        col("item.link").alias("url"),
        iso_feed_date(col("item.pubDate")).alias("published_at"),
    )


def _primary_candidates(items: Column, decoded_titles: Column, limit: int) -> Column:
    def build_candidate(item: Column, title: Column) -> Column:
        return _candidate(item, title, lower(title))

    candidates = zip_with(
        items, transform(decoded_titles, single_line), build_candidate
    )
    valid_candidates = F.filter(
        candidates, lambda item: length(item.title) >= MIN_TITLE_LENGTH
    )
    return F.slice(valid_candidates, 1, limit)


def _secondary_candidates(items: Column, limit: int) -> Column:
    def build_candidate(item: Column, title: Column) -> Column:
        return _candidate(
            item, title, _search_text(title, single_line(item.description))
        )

    candidates = zip_with(items, transform(items.title, single_line), build_candidate)
    return F.slice(
        F.filter(candidates, lambda item: _is_relevant(item.title, item.text)), 1, limit
    )


def _candidate(item: Column, title: Column, text: Column) -> Column:
    return struct(
        title.alias("title"),
        lower(title).alias("key"),
        text.alias("text"),
        item.link.alias("link"),
        item.pubDate.alias("pubDate"),
    )


def _search_text(title: Column, description: Column) -> Column:
    return lower(concat(title, lit(" "), description))


def _is_relevant(title: Column, text: Column) -> Column:
    return (
        (title != "")
        & contains_any_single_eval(text, PLACE_TERMS)
        & contains_any_single_eval(text, SAFETY_TERMS)
    )


def _infer_borough(text: Column) -> Column:
    rules = ((contains_any(text, terms), name) for name, terms in BOROUGH_TERMS.items())
    return first_match(rules, city.CITYWIDE)
