"""Clean census tracts and roll them up to neighborhoods and boroughs.

Medians are non-additive, so the ``approx_`` columns are weighted means of the tract medians.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    lpad,
    nullif,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from civicspark import schemas
from civicspark.functions.numbers import half_up, weighted_mean
from civicspark.operators.relational import rank_rows, require_between

# The census uses a large negative sentinel value for missing estimates in these columns.
_MONEY_COLUMNS = (
    "median_household_income",
    "median_household_income_moe",
    "per_capita_income",
    "median_gross_rent",
)
_AVERAGED_COLUMNS = (
    "median_household_income",
    "per_capita_income",
    "median_gross_rent",
)
_RACE_ETHNICITY_COLUMNS = (
    "white_alone",
    "black_alone",
    "asian_alone",
    "hispanic_or_latino",
)
_SUMMED_COLUMNS = (
    "total_population",
    "poverty_count",
    *_RACE_ETHNICITY_COLUMNS,
    "owner_occupied_units",
    "renter_occupied_units",
    "education_pop_25_plus",
)
_DEGREE_COLUMNS = (
    "bachelors_degree",
    "masters_degree",
    "professional_degree",
    "doctorate_degree",
)


def clean_census(raw: DataFrame) -> DataFrame:
    """Zero-pad county and tract codes, and replace income and rent sentinels with null."""
    cleaning_exprs = {
        "county_fips": lpad("county_fips", 3, "0"),
        "tract": lpad("tract", 6, "0"),
        **{name: when(col(name) >= 0, col(name)) for name in _MONEY_COLUMNS},
    }
    tracts = raw.select(*schemas.RAW_CENSUS.names).withColumns(cleaning_exprs)
    return tracts.withColumnRenamed("geoid", "tract_geoid")


def clean_crosswalk(raw: DataFrame) -> DataFrame:
    """Standardize column names and zero-pad codes in the tract-to-neighborhood crosswalk."""
    return raw.select(
        col("geoid").alias("tract_geoid"),
        lpad("countyfips", 3, "0").alias("county_fips"),
        col("borocode").alias("borough_code"),
        col("boroname").alias("borough"),
        "boroct2020",
        lpad("ct2020", 6, "0").alias("tract_2020"),
        col("ctlabel").alias("tract_label"),
        *[
            col(f"nta{suffix}").alias(f"nta_{suffix}")
            for suffix in ("code", "type", "name", "abbrev")
        ],
        *[
            col(f"cdta{suffix}").alias(f"cdta_{suffix}")
            for suffix in ("code", "type", "name")
        ],
    )


def neighborhood_demographics(census: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compute totals, population-weighted income and rent, and shares per neighborhood.

    Expects the cleaned tables. As in an inner join, unmatched tracts are dropped and duplicate
    tracts count once per matching row pair. To avoid join fan-out, both sides are pre-aggregated
    and each tract's sums are multiplied by its crosswalk row count.
    """
    population = nullif("total_population", lit(0.0))
    measures = {
        **{name: col(name) for name in _SUMMED_COLUMNS},
        "bachelors_or_higher_count": reduce(add, map(col, _DEGREE_COLUMNS)),
        **{f"approx_{name}": col(name) * population for name in _AVERAGED_COLUMNS},
    }
    tract_totals = census.groupBy("tract_geoid").agg(
        F.max("acs_year").alias("acs_year"),
        *[F.sum(measures[name]).alias(name) for name in measures],
    )
    tract_mappings = crosswalk.groupBy("tract_geoid", "nta_code").agg(
        F.min("nta_name").alias("nta_name"),
        F.min("borough").alias("borough"),
        count("*").alias("listings"),
    )
    mapping_count = col("listings")
    neighborhood_totals = (
        tract_totals.join(tract_mappings, "tract_geoid")
        .groupBy("nta_code")
        .agg(
            F.min("nta_name").alias("nta_name"),
            F.min("borough").alias("borough"),
            F.max("acs_year").alias("acs_year"),
            count("*").alias("tract_count"),
            *[F.sum(col(name) * mapping_count).alias(name) for name in measures],
        )
    )
    means = {
        f"approx_{n}": try_divide(f"approx_{n}", "total_population")
        for n in _AVERAGED_COLUMNS
    }
    occupied_units = col("owner_occupied_units") + col("renter_occupied_units")
    degree_share = try_divide("bachelors_or_higher_count", "education_pop_25_plus")
    return neighborhood_totals.withColumns(means).select(
        "*",
        try_divide("poverty_count", "total_population").alias("poverty_rate"),
        *[
            try_divide(name, "total_population").alias(f"{name}_share")
            for name in _RACE_ETHNICITY_COLUMNS
        ],
        try_divide("renter_occupied_units", occupied_units).alias("renter_share"),
        degree_share.alias("bachelors_or_higher_share"),
    )


def neighborhood_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return old and new key metrics per neighborhood, null where a version lacks its code."""
    comparison_cols = (
        "borough",
        "acs_year",
        "tract_count",
        "total_population",
        "approx_median_household_income",
        "approx_median_gross_rent",
        "poverty_rate",
    )
    join_condition = col("old.nta_code").eqNullSafe(col("new.nta_code"))
    joined = old.alias("old").join(new.alias("new"), join_condition, "full")
    return joined.select(
        coalesce("old.nta_code", "new.nta_code").alias("nta_code"),
        *[
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in comparison_cols
            for side in ("old", "new")
        ],
    )


def borough_demographics(neighborhoods: DataFrame) -> DataFrame:
    """Aggregate by borough, uppercased to match the fact tables. Weight rent by renter units."""
    population = col("total_population")
    renter_units = col("renter_occupied_units")
    measures = {
        "total_population": F.sum(population),
        "poverty_rate": try_divide(F.sum("poverty_count"), F.sum(population)),
        "renter_share": try_divide(
            F.sum(renter_units), F.sum(renter_units + col("owner_occupied_units"))
        ),
        "bachelors_or_higher_share": try_divide(
            F.sum("bachelors_or_higher_count"), F.sum("education_pop_25_plus")
        ),
        "approx_median_household_income": weighted_mean(
            col("approx_median_household_income"), population
        ),
        "approx_median_gross_rent": weighted_mean(
            col("approx_median_gross_rent"), renter_units
        ),
    }
    return (
        neighborhoods.filter(col("borough").isNotNull())
        .groupBy(upper("borough").alias("borough"))
        .agg(*[expr.alias(name) for name, expr in measures.items()])
    )


def borough_income_preview(neighborhoods: DataFrame) -> DataFrame:
    """Return population-weighted income and rent per borough in whole dollars; nulls count as 0."""
    population = col("total_population")
    income = weighted_mean(zeroifnull("approx_median_household_income"), population)
    rent = weighted_mean(zeroifnull("approx_median_gross_rent"), population)
    return (
        neighborhoods.filter((col("borough") != "") & (population > 0))
        .groupBy("borough")
        .agg(half_up(income).alias("median_income"), half_up(rent).alias("median_rent"))
    )


def list_neighborhoods(
    neighborhoods: DataFrame, limit: int = 500, top_n: int = 25
) -> DataFrame:
    """List neighborhoods by borough and name, with ``income_rank`` for the overall ``top_n``."""
    require_between("limit", limit, 1, 500)
    income_order = [desc("approx_median_household_income"), "nta_code"]
    income_ranks = rank_rows(neighborhoods, income_order, top_n, "income_rank")
    income_ranks = income_ranks.select(
        "income_rank", col("nta_code").alias("ranked_code")
    )
    ordered = rank_rows(
        neighborhoods, ["borough", "nta_name", "nta_code"], limit, "list_position"
    )
    return (
        ordered.join(
            income_ranks, col("nta_code").eqNullSafe(col("ranked_code")), "left"
        )
        .select(
            "list_position",
            "income_rank",
            "nta_code",
            "nta_name",
            "borough",
            "acs_year",
            "tract_count",
            "total_population",
            *[f"approx_{name}" for name in _AVERAGED_COLUMNS],
            "poverty_rate",
            *[f"{name}_share" for name in _RACE_ETHNICITY_COLUMNS],
            "renter_share",
            "bachelors_or_higher_share",
        )
        .orderBy("list_position")
    )
