"""Flatten polled GTFS-realtime alert documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    from_json,
    get_json_object,
    greatest,
    inline_outer,
    lit,
    size,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from civicspark.functions.entities import unescape
from civicspark.functions.text import joined_set, default_if_empty, strip
from civicspark.functions.times import from_epoch_seconds
from civicspark.schemas import RAW_ALERTS, TEXT, columns
from civicspark.sources.json_pages import STRICT_JSON_OPTIONS, parse_bodies
from civicspark.sources.outcomes import EMPTY, INVALID, OUTCOME, RECORD, UNREADABLE

DEFAULT_ALERT_TYPE = "Service Alert"

# JSON key of the transit agency's extension to the standard alert.
_EXTENSION = "transit_realtime.mercury_alert"

# Timestamps are declared as strings because the feed sends numbers, strings and malformed values.
_PERIOD_SCHEMA = columns(start=TEXT, end=TEXT)
_INFORMED_ENTITY_SCHEMA = columns(route_id=TEXT, agency_id=TEXT)
_TRANSLATION_SCHEMA = columns(language=TEXT, text=TEXT)

# Spark discards a typed array if any element has the wrong type, so parse elements individually.
_STRING_ARRAY = ArrayType(TEXT)
_ALERT_SCHEMA = columns(
    active_period=_STRING_ARRAY,
    informed_entity=_STRING_ARRAY,
    header_text=columns(translation=_STRING_ARRAY),
    **{_EXTENSION: columns(alert_type=TEXT, created_at=TEXT, updated_at=TEXT)},
)
_ENTITY_SCHEMA = columns(id=TEXT, alert=_ALERT_SCHEMA)
FEED_SCHEMA = columns(header=columns(timestamp=TEXT), entity=_STRING_ARRAY)


def decode_alert_feeds(feeds: DataFrame) -> DataFrame:
    """Return one row per alert and active period, with ``feed_id``, outcome and raw alert columns.

    An alert without periods still produces one row, with null active timestamps. Non-object array
    elements are treated as empty objects. A document whose ``entity`` is present but not an array
    is marked invalid, since treating it as empty would clear that day's alerts.
    """
    feed_columns = ["feed_id", "snapshot_ts", "mode", OUTCOME, "feed_timestamp"]
    body = col("body")
    outcome = (
        when(body.isNull(), UNREADABLE)
        .when(size(body.entity) > 0, RECORD)
        .when(
            body.entity.isNull() & get_json_object("sent", "$.entity").isNotNull(),
            INVALID,
        )
        .otherwise(EMPTY)
    )
    entities_df = (
        parse_bodies(feeds.withColumn("sent", body), FEED_SCHEMA)
        .withColumn(OUTCOME, outcome)
        .withColumn("feed_timestamp", from_epoch_seconds(body.header.timestamp))
        .select(
            *feed_columns,
            inline_outer(_parse_json_elements(body.entity, _ENTITY_SCHEMA)),
        )
        .withColumns(
            {
                "informed": _parse_json_elements(
                    col("alert.informed_entity"), _INFORMED_ENTITY_SCHEMA
                ),
                "translations": _parse_json_elements(
                    col("alert.header_text.translation"), _TRANSLATION_SCHEMA
                ),
            }
        )
    )

    alert = col("alert")
    informed_entities = col("informed")
    extension = alert[_EXTENSION]
    alerts_df = entities_df.select(
        *feed_columns,
        coalesce("id", lit("")).alias("alert_id"),
        default_if_empty(extension.alert_type, DEFAULT_ALERT_TYPE).alias("alert_type"),
        strip(unescape(_english_text(col("translations")))).alias("header_text"),
        joined_set(informed_entities.route_id).alias("route_ids"),
        joined_set(informed_entities.agency_id).alias("agency_ids"),
        from_epoch_seconds(extension.created_at).alias("created_at_ts"),
        from_epoch_seconds(extension.updated_at).alias("updated_at_ts"),
        coalesce(array_size(informed_entities), lit(0))
        .cast("long")
        .alias("informed_entity_count"),
        _parse_json_elements(alert.active_period, _PERIOD_SCHEMA).alias("periods"),
    )
    return (
        alerts_df.select("*", inline_outer("periods"))
        .withColumn("active_start_ts", from_epoch_seconds(col("start")))
        .withColumn("active_end_ts", from_epoch_seconds(col("end")))
        .select("feed_id", OUTCOME, *RAW_ALERTS.names)
    )


def _parse_json_elements(elements: Column, schema: StructType) -> Column:
    return transform(
        elements, lambda element: from_json(element, schema, STRICT_JSON_OPTIONS)
    )


def _english_text(translations: Column) -> Column:
    """Return the first English text, falling back to the first translation and then to ``''``."""
    position = greatest(array_position(translations.language, "en"), lit(1)).cast("int")
    return coalesce(try_element_at(translations.text, position), lit(""))
