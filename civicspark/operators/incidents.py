"""Build the incident fact table from raw police reports and reconcile its row counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    hour,
    least,
    lit,
    month,
    to_date,
    when,
    year,
    zeroifnull,
)

from civicspark import city, schemas
from civicspark.functions.choices import first_match
from civicspark.functions.text import clean_label, normalize_label
from civicspark.functions.times import combine_date_and_time, weekday
from civicspark.operators.relational import (
    get_column_prefix,
    count_by,
    deduplicate_by_key,
    deduplicate_and_partition_by_day,
)

# Placeholder values that indicate a missing borough in a police report.
PLACEHOLDER_BOROUGHS = ("", "(NULL)", "NULL", "N/A", "UNKNOWN")

# Fact column -> raw column, for values that are copied unchanged.
_PASSTHROUGH_COLUMNS = {
    "complaint_id": "cmplnt_num",
    "source_dataset": "source_dataset",
    "reported_ts": "rpt_dt",
    "precinct": "addr_pct_cd",
    "offense_code": "ky_cd",
    "internal_classification_code": "pd_cd",
    "x_coord": "x_coord_cd",
    "y_coord": "y_coord_cd",
    "latitude": "latitude",
    "longitude": "longitude",
}

# Fact column -> raw column, for values that are cleaned with ``clean_label``.
_LABEL_COLUMNS = {
    "offense_description": "ofns_desc",
    "internal_classification_description": "pd_desc",
    "attempt_completed": "crm_atpt_cptd_cd",
    "law_category": "law_cat_cd",
    "borough": "boro_nm",
    "occurrence_location": "loc_of_occur_desc",
    "premise_type": "prem_typ_desc",
    "jurisdiction": "juris_desc",
    "park_name": "parks_nm",
    "housing_development": "hadevelopt",
    "housing_psa": "housing_psa",
    "patrol_borough": "patrol_boro",
    "station_name": "station_name",
    "transit_district": "transit_district",
}

_SOURCE_COLUMNS = (
    _PASSTHROUGH_COLUMNS | _LABEL_COLUMNS | {"complaint_end_ts": "cmplnt_to_tm"}
)


def is_within_city(latitude: Column, longitude: Column) -> Column:
    """Check whether a point is in the city's bounding box; null if a coordinate is missing."""
    return latitude.between(*city.LATITUDES) & longitude.between(*city.LONGITUDES)


def incident_fact(
    raw: DataFrame, columns: Sequence[str] | None = None, by_day: bool = False
) -> DataFrame:
    """Return one cleaned row per complaint with a start date, a borough and in-city coordinates.

    Valid records are deduplicated across both sources by latest report date, then latest start
    time, with ties broken by the remaining columns in descending order. Pass ``columns`` to read
    only what is needed; the same rows are returned at lower cost. With ``by_day``, the result is
    repartitioned for a date-partitioned write.
    """
    columns = columns or schemas.INCIDENT_FACT.names
    parsed_start = combine_date_and_time(col("cmplnt_fr_dt"), col("cmplnt_fr_tm"))
    valid = raw.filter(reduce(and_, _validity_conditions().values())).withColumn(
        "complaint_start_ts", parsed_start
    )

    source_cols = [_SOURCE_COLUMNS[name] for name in columns if name in _SOURCE_COLUMNS]
    order_by = [
        "rpt_dt",
        "complaint_start_ts",
        *get_column_prefix(schemas.RAW_INCIDENTS.names, source_cols),
    ]
    if by_day:
        deduplicated = deduplicate_and_partition_by_day(
            valid, ["cmplnt_num"], order_by, "complaint_start_ts"
        )
    else:
        deduplicated = deduplicate_by_key(valid, ["cmplnt_num"], order_by)

    start_ts = col("complaint_start_ts")
    column_exprs = {
        "complaint_end_ts": combine_date_and_time(
            col("cmplnt_to_dt"), col("cmplnt_to_tm")
        ),
        "complaint_date": to_date(start_ts),
        "complaint_year": year(start_ts).cast("long"),
        "complaint_month": month(start_ts).cast("long"),
        "complaint_day_of_week": weekday(start_ts),
        "complaint_hour": hour(start_ts).cast("long"),
        "has_valid_nyc_coordinates": lit(True),
        **{
            name: col(_PASSTHROUGH_COLUMNS[name])
            for name in columns
            if name in _PASSTHROUGH_COLUMNS
        },
        **{
            name: clean_label(_LABEL_COLUMNS[name])
            for name in columns
            if name in _LABEL_COLUMNS
        },
    }
    return deduplicated.withColumns(column_exprs).select(*columns)


def get_recent_incidents(
    raw: DataFrame, columns: Sequence[str], length: int, not_after: date = date.max
) -> DataFrame:
    """Return incident fact rows from the start of the latest ``length``-day window onward.

    The window ends on the latest complaint date or ``not_after``, whichever is earlier; rows after
    it are also returned. The report and start timestamps alone determine a complaint's date after
    deduplication, so the requested columns are read and shuffled only for recent reports.
    """
    complaint_dates = incident_fact(raw, ["complaint_id", "complaint_date"]).toDF(
        "winner", "day"
    )
    start_date = date_sub(least(F.max("day"), lit(not_after)), length - 1)
    cutoff_ts = complaint_dates.select(start_date.cast("timestamp")).scalar()
    recent = raw.filter(col("cmplnt_fr_dt") >= cutoff_ts)
    candidates = incident_fact(recent, list(dict.fromkeys(["complaint_id", *columns])))
    join_condition = col("complaint_id").eqNullSafe(col("winner"))
    return candidates.join(
        complaint_dates.filter(col("day") >= cutoff_ts), join_condition, "semi"
    ).select(*columns)


def reconcile_row_counts(raw: DataFrame) -> DataFrame:
    """Reconcile raw row counts with the incident fact for each source dataset.

    Each report is counted under the first validation rule it fails, as ``superseded`` if it is
    removed by deduplication, or as ``kept``. These counts add up to ``raw_rows``.
    """
    conditions = _validity_conditions()
    rejection_reason = first_match(
        (~is_valid.eqNullSafe(True), name) for name, is_valid in conditions.items()
    )
    by_source = raw.select("source_dataset", rejection_reason.alias("reason")).groupBy(
        "source_dataset"
    )
    counts = by_source.agg(
        count("*").alias("raw_rows"),
        *[count_if(col("reason") == name).alias(name) for name in conditions],
        count_if(col("reason").isNull()).alias("usable"),
    )
    fact_counts = count_by(
        incident_fact(raw, ["source_dataset"]), ["source_dataset"], "kept"
    )
    return counts.join(fact_counts, "source_dataset", "left").select(
        "source_dataset",
        "raw_rows",
        *conditions,
        (col("usable") - zeroifnull("kept")).alias("superseded"),
        zeroifnull("kept").alias("kept"),
    )


def build_change_log(diff: DataFrame) -> DataFrame:
    """Label ``diff_by_key`` rows as insert, update or delete, with old/new dates and categories."""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return diff.select(
        "complaint_id",
        change_type.alias("change"),
        old.complaint_date.alias("old_date"),
        new.complaint_date.alias("new_date"),
        old.law_category.alias("old_law_category"),
        new.law_category.alias("new_law_category"),
    )


def _validity_conditions() -> dict[str, Column]:
    """Return the conditions a valid report must satisfy, keyed by rejection reason."""
    return {
        "no_start": col("cmplnt_fr_dt").isNotNull(),
        "off_map": is_within_city(col("latitude"), col("longitude")),
        "no_borough": ~normalize_label("boro_nm").isin(*PLACEHOLDER_BOROUGHS),
    }
