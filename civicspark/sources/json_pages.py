"""Decode fetched JSON pages of service requests, police reports and crosswalk records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    from_json,
    json_array_length,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    to_date,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from civicspark import city, schemas
from civicspark.functions.casts import cast_from_string
from civicspark.sources.outcomes import EMPTY, INVALID, OUTCOME, RECORD, UNREADABLE

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Delimits a number encoded as a string. Uses Unicode noncharacters, which shouldn't occur in data.
_NUMBER_SENTINEL = "\ufdd0\ufdef"


def parse_bodies(documents: DataFrame, schema: DataType) -> DataFrame:
    """Parse the JSON in ``body``, setting it to null if it is malformed or doesn't match ``schema``.

    On its own, ``from_json`` ignores trailing content and accepts an object as a single-element
    array. To reject both, the body must parse when wrapped in an object and when wrapped in an
    array. Whitespace is the only trailing content that is valid in both.
    """
    is_single_value = json_array_length(concat(lit("["), "body", lit("]"))) == 1
    envelope = when(
        is_single_value, concat(lit('{"value":'), "body", lit(',"closed":true}'))
    )
    envelope_schema = schemas.columns(value=schema, closed=schemas.BOOLEAN)
    parsed = documents.withColumn(
        "body", from_json(envelope, envelope_schema, STRICT_JSON_OPTIONS)
    )
    return parsed.withColumn("body", when(col("body.closed"), col("body.value")))


def decode_pages(pages: DataFrame, schema: StructType) -> DataFrame:
    """Decode pages whose body is a JSON array of flat records.

    Each entry has the page's other columns, its outcome, a zero-based ``record_no``, and the
    schema's columns. To tolerate schema drift, missing keys and values that can't be cast become
    null, and extra keys are dropped.
    """
    string_schema = schemas.columns(**dict.fromkeys(schema.names, schemas.TEXT))
    page_columns = [name for name in pages.columns if name != "body"]
    records = col("body")
    is_valid = ~exists(records, lambda record: record.isNull())
    outcome = (
        when(size(records) == 0, EMPTY).when(is_valid, RECORD).otherwise(UNREADABLE)
    )
    return (
        parse_bodies(
            pages.withColumn("body", _quote_numeric_codes(schema)),
            ArrayType(string_schema),
        )
        .select(
            *page_columns, outcome.alias(OUTCOME), when(is_valid, records).alias("body")
        )
        .select(
            *page_columns,
            OUTCOME,
            posexplode_outer("body").alias("record_no", "record"),
        )
        .select(
            *page_columns,
            OUTCOME,
            col("record_no").cast("long"),
            *[
                _parse_field(col("record")[f.name], f.dataType).alias(f.name)
                for f in schema
            ],
        )
    )


def decode_request_pages(pages: DataFrame) -> DataFrame:
    """Decode service requests, keeping those created within their page's requested window."""
    return decode_pages(pages, schemas.RAW_REQUESTS).filter(
        _is_in_requested_window("created_date")
    )


def decode_incident_pages(pages: DataFrame) -> DataFrame:
    """Decode police reports, keeping incidents that began within their page's requested window.

    ``source_dataset`` comes from the page, not the record. A page with an unknown source or an
    empty window is marked invalid, and its body isn't parsed.
    """
    is_known_source = col("source_dataset").isin(*city.INCIDENT_SOURCES)
    is_valid = is_known_source & (col("window_start") < col("window_end"))
    record_schema = StructType(
        [f for f in schemas.RAW_INCIDENTS if f.name != "source_dataset"]
    )
    return (
        decode_pages(
            pages.withColumn("body", when(is_valid, col("body"))), record_schema
        )
        .filter(_is_in_requested_window("cmplnt_fr_dt"))
        .withColumn(OUTCOME, when(is_valid, col(OUTCOME)).otherwise(INVALID))
    )


def decode_crosswalk_pages(responses: DataFrame) -> DataFrame:
    """Decode the tract-to-neighborhood crosswalk records in the geography responses."""
    pages = responses.filter(col("dataset") == "crosswalk")
    return decode_pages(
        pages.select("response_id", "vintage", "body"), schemas.RAW_CROSSWALK
    )


def _quote_numeric_codes(schema: StructType) -> Column:
    """Return ``body`` with numeric values of string fields quoted and wrapped in sentinels.

    Otherwise ``from_json`` reformats them, turning the tax lot 2199990001.0 into 2.199990001E9.
    """
    string_keys = "|".join(
        field.name for field in schema if field.dataType == schemas.TEXT
    )
    # Numbers are rare, so run the lookahead for a number before the lookbehind for its key.
    key_end_pattern = rf'"(?=\s*+:\s*+[-\d])(?<="(?:{string_keys})")'
    number_pattern = rf"{key_end_pattern}\s*+:\s*+({_JSON_NUMBER_PATTERN})"
    return regexp_replace(
        "body", number_pattern, f'":"{_NUMBER_SENTINEL}$1{_NUMBER_SENTINEL}"'
    )


def _parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to its type, stripping number sentinels and, in nested JSON, the added quotes."""
    if data_type != schemas.TEXT:
        return cast_from_string(text, data_type)
    restored = regexp_replace(
        text, f'"?{_NUMBER_SENTINEL}({_JSON_NUMBER_PATTERN}){_NUMBER_SENTINEL}"?', "$1"
    )
    return when(text.contains(_NUMBER_SENTINEL), restored).otherwise(text)


def _is_in_requested_window(event_time: str) -> Column:
    day = to_date(event_time)
    in_window = (day >= col("window_start")) & (day < col("window_end"))
    return (col(OUTCOME) != RECORD) | in_window
