"""Decode per-county census responses, each a JSON array of rows starting with a header row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    col,
    concat,
    explode_outer,
    forall,
    get,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from civicspark import city
from civicspark.functions.casts import to_double
from civicspark.functions.choices import lookup
from civicspark.schemas import CENSUS_VARIABLES, TEXT
from civicspark.sources.json_pages import parse_bodies
from civicspark.sources.outcomes import EMPTY, INVALID, OUTCOME, RECORD, UNREADABLE


def decode_census_responses(responses_df: DataFrame) -> DataFrame:
    """Return one row per tract, with ``response_id``, ``vintage``, outcome and raw census columns.

    Values are looked up by header name, so counties may reorder or omit variables. A response is
    invalid if its header lacks ``NAME`` or ``tract``, or if a row's length differs from the
    header's, since that row's values cannot be reliably mapped to columns.
    """
    rows = col("body")
    header = get(rows, 0)
    is_valid = (
        array_contains(header, "NAME")
        & array_contains(header, "tract")
        & forall(rows, lambda row: array_size(row) == array_size(header))
    )
    outcome = (
        when(rows.isNull(), UNREADABLE)
        .when(is_valid, when(size(rows) > 1, RECORD).otherwise(EMPTY))
        .otherwise(INVALID)
    )
    data_rows = when(is_valid, F.slice(rows, 2, size(rows)))
    tracts_df = (
        parse_bodies(
            responses_df.filter(col("dataset") == "census"), ArrayType(ArrayType(TEXT))
        )
        .withColumns({OUTCOME: outcome, "header": header})
        .withColumn("cells", explode_outer(data_rows))
    )
    return tracts_df.select(
        "response_id",
        "vintage",
        OUTCOME,
        col("vintage").alias("acs_year"),
        lit(city.STATE_FIPS).alias("state_fips"),
        "county_fips",
        lookup("county_fips", city.COUNTY_NAMES).alias("county_name"),
        _cell_by_header("tract").alias("tract"),
        concat(lit(city.STATE_FIPS), "county_fips", _cell_by_header("tract")).alias(
            "geoid"
        ),
        _cell_by_header("NAME").alias("name"),
        *[
            to_double(_cell_by_header(code)).alias(name)
            for name, code in CENSUS_VARIABLES.items()
        ],
    )


def _cell_by_header(column_name: str) -> Column:
    return get("cells", array_position("header", column_name).cast("int") - 1)
