"""Parse items from RSS documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    from_xml,
    get,
    length,
    lit,
    overlay,
    regexp_extract_all,
    regexp_substr,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from civicspark.schemas import TEXT, columns

_TAGS = ("title", "description", "link", "pubDate")

# Read each tag as an array so the first occurrence can be selected if an item repeats it.
_ITEM_SCHEMA = columns(**dict.fromkeys(_TAGS, ArrayType(TEXT)))
_GATHERED = "gathered_rss_items"
_ILL_FORMED = "ill_formed_rss"
_DOCUMENT_SCHEMA = columns(
    **{_GATHERED: columns(item=ArrayType(_ITEM_SCHEMA)), _ILL_FORMED: TEXT}
)
_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": _ILL_FORMED,
}

# "<" starts a tag everywhere except in comments, processing instructions and CDATA sections.
_COMMENT_OR_PI_PATTERN = r"(?>(?s)<!--.*?-->|<\?.*?\?>)"
_NON_MARKUP_PATTERN = rf"{_COMMENT_OR_PI_PATTERN}|(?>(?s)<!\[CDATA\[.*?\]\]>)"
_LAST_END_TAG_PATTERN = rf"</[^<>]++>(?:\s|{_COMMENT_OR_PI_PATTERN})*+\z"
_MAX_ITEM_DEPTH = 8


def parse_rss_items(xml: Column) -> Column:
    """Extract title, description, link and pubDate from items at any depth, in document order.

    Missing tags become null. A null or malformed document yields an empty array.

    Spark's XML parser needs a fixed path and stops at the end of the root element. All items are
    therefore copied to just before the last end tag, and are parsed only if it closes the root.
    """
    matches = regexp_extract_all(
        xml, lit(f"{_NON_MARKUP_PATTERN}|(?=({_item_pattern(_MAX_ITEM_DEPTH)}))<"), 1
    )
    wrapped_items = concat(
        lit(f"<{_GATHERED}>"), array_join(matches, ""), lit(f"</{_GATHERED}>")
    )
    suffix_length = length(regexp_substr(xml, lit(_LAST_END_TAG_PATTERN)))
    rewritten_xml = overlay(xml, wrapped_items, length(xml) - suffix_length + 1, 0)
    parsed = array(from_xml(rewritten_xml, _DOCUMENT_SCHEMA, _OPTIONS))
    valid_document = get(
        F.filter(parsed, lambda document: document[_ILL_FORMED].isNull()), 0
    )
    items = transform(
        valid_document[_GATHERED]["item"],
        lambda item: struct(*[get(item[tag], 0).alias(tag) for tag in _TAGS]),
    )
    return coalesce(items, array())


def _item_pattern(max_depth: int) -> str:
    """Build a regex matching a complete item element with up to ``max_depth`` levels of nested items."""
    nested_item = f"|{_item_pattern(max_depth - 1)}" if max_depth else ""
    content = rf"[^<]++|<(?![!?]|/?item[\s/>])|{_NON_MARKUP_PATTERN}{nested_item}"
    attributes = r"""(?:[^"'/>]++|"[^"]*+"|'[^']*+')*+"""
    return rf"<item(?=[\s/>]){attributes}(?:/>|>(?:{content})*+</item\s*+>)"
