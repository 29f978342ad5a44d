"""Schemas for the input tables and the day-partitioned tables. All columns are nullable.

Column order matters in the raw tables: deduplication breaks ties by keeping the greatest row,
comparing columns from left to right.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(*parts: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by one field per keyword argument."""
    extra_fields = [StructField(name, data_type) for name, data_type in types.items()]
    return StructType([field for part in parts for field in part] + extra_fields)


RAW_REQUESTS = columns(
    unique_key=TEXT,
    created_date=TIMESTAMP,
    closed_date=TIMESTAMP,
    agency=TEXT,
    agency_name=TEXT,
    complaint_type=TEXT,
    descriptor=TEXT,
    location_type=TEXT,
    incident_zip=TEXT,
    incident_address=TEXT,
    street_name=TEXT,
    cross_street_1=TEXT,
    cross_street_2=TEXT,
    address_type=TEXT,
    city=TEXT,
    status=TEXT,
    resolution_description=TEXT,
    resolution_action_updated_date=TIMESTAMP,
    community_board=TEXT,
    council_district=LONG,
    bbl=TEXT,
    borough=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    open_data_channel_type=TEXT,
)

RAW_INCIDENTS = columns(
    source_dataset=TEXT,
    cmplnt_num=TEXT,
    cmplnt_fr_dt=TIMESTAMP,
    cmplnt_fr_tm=TEXT,
    cmplnt_to_dt=TIMESTAMP,
    cmplnt_to_tm=TEXT,
    addr_pct_cd=LONG,
    rpt_dt=TIMESTAMP,
    ky_cd=LONG,
    ofns_desc=TEXT,
    pd_cd=LONG,
    pd_desc=TEXT,
    crm_atpt_cptd_cd=TEXT,
    law_cat_cd=TEXT,
    boro_nm=TEXT,
    loc_of_occur_desc=TEXT,
    prem_typ_desc=TEXT,
    juris_desc=TEXT,
    parks_nm=TEXT,
    hadevelopt=TEXT,
    housing_psa=TEXT,
    x_coord_cd=DOUBLE,
    y_coord_cd=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    patrol_boro=TEXT,
    station_name=TEXT,
    transit_district=TEXT,
)

RAW_ALERTS = columns(
    snapshot_ts=TIMESTAMP,
    feed_timestamp=TIMESTAMP,
    mode=TEXT,
    alert_id=TEXT,
    alert_type=TEXT,
    header_text=TEXT,
    route_ids=TEXT,
    agency_ids=TEXT,
    active_start_ts=TIMESTAMP,
    active_end_ts=TIMESTAMP,
    created_at_ts=TIMESTAMP,
    updated_at_ts=TIMESTAMP,
    informed_entity_count=LONG,
)

# Maps each census measure to its Census Bureau variable code.
CENSUS_VARIABLES = {
    "total_population": "B01003_001E",
    "median_household_income": "B19013_001E",
    "median_household_income_moe": "B19013_001M",
    "per_capita_income": "B19301_001E",
    "median_gross_rent": "B25064_001E",
    "poverty_count": "B17001_002E",
    "white_alone": "B02001_002E",
    "black_alone": "B02001_003E",
    "asian_alone": "B02001_005E",
    "hispanic_or_latino": "B03003_003E",
    "owner_occupied_units": "B25003_002E",
    "renter_occupied_units": "B25003_003E",
    "education_pop_25_plus": "B15003_001E",
    "bachelors_degree": "B15003_022E",
    "masters_degree": "B15003_023E",
    "professional_degree": "B15003_024E",
    "doctorate_degree": "B15003_025E",
}

RAW_CENSUS = columns(
    acs_year=LONG,
    state_fips=TEXT,
    county_fips=TEXT,
    county_name=TEXT,
    tract=TEXT,
    geoid=TEXT,
    name=TEXT,
    **dict.fromkeys(CENSUS_VARIABLES, DOUBLE),
)

RAW_CROSSWALK = columns(
    geoid=TEXT,
    countyfips=TEXT,
    borocode=TEXT,
    boroname=TEXT,
    boroct2020=TEXT,
    ct2020=TEXT,
    ctlabel=TEXT,
    ntacode=TEXT,
    ntatype=TEXT,
    ntaname=TEXT,
    ntaabbrev=TEXT,
    cdtacode=TEXT,
    cdtatype=TEXT,
    cdtaname=TEXT,
)

INPUTS = {
    "raw_requests": RAW_REQUESTS,
    "raw_incidents": RAW_INCIDENTS,
    "raw_alerts": RAW_ALERTS,
    "raw_census": RAW_CENSUS,
    "raw_crosswalk": RAW_CROSSWALK,
    "request_pages": columns(
        page_id=LONG,
        fetched_at=TIMESTAMP,
        window_start=DATE,
        window_end=DATE,
        body=TEXT,
    ),
    "incident_pages": columns(
        page_id=LONG,
        fetched_at=TIMESTAMP,
        source_dataset=TEXT,
        window_start=DATE,
        window_end=DATE,
        body=TEXT,
    ),
    "alert_feeds": columns(feed_id=LONG, snapshot_ts=TIMESTAMP, mode=TEXT, body=TEXT),
    "geo_responses": columns(
        response_id=LONG, dataset=TEXT, vintage=LONG, county_fips=TEXT, body=TEXT
    ),
    "building_files": columns(file_id=LONG, body=TEXT),
    "request_exports": columns(export_id=LONG, body=BinaryType()),
    "news_feeds": columns(
        poll_id=LONG, polled_at=TIMESTAMP, primary_xml=TEXT, secondary_xml=TEXT
    ),
    "risk_scenarios": columns(
        scenario_id=LONG,
        location=TEXT,
        time_range=TEXT,
        activity=TEXT,
        awareness=TEXT,
        appearance=TEXT,
        movement=TEXT,
        environment=TEXT,
        group_context=TEXT,
        chaos=TEXT,
    ),
}

# Building attributes used by the reports. Source files may have extra or missing columns.
BUILDINGS = columns(
    bbl=LONG,
    borough=TEXT,
    block=LONG,
    lot=LONG,
    address=TEXT,
    ownername=TEXT,
    bldgclass=TEXT,
    numfloors=DOUBLE,
    unitsres=LONG,
    yearbuilt=LONG,
    assesstot=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    notes=TEXT,
)

REQUEST_FACT = columns(
    unique_key=TEXT,
    complaint_created_date=DATE,
    created_ts=TIMESTAMP,
    closed_ts=TIMESTAMP,
    agency=TEXT,
    complaint_type=TEXT,
    borough=TEXT,
    bbl=TEXT,
    bin=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    incident_zip=TEXT,
    incident_address=TEXT,
    resolution_hours=LONG,
)

INCIDENT_FACT = columns(
    complaint_id=TEXT,
    source_dataset=TEXT,
    complaint_start_ts=TIMESTAMP,
    complaint_end_ts=TIMESTAMP,
    reported_ts=TIMESTAMP,
    complaint_date=DATE,
    complaint_year=LONG,
    complaint_month=LONG,
    complaint_day_of_week=LONG,
    complaint_hour=LONG,
    precinct=LONG,
    offense_code=LONG,
    offense_description=TEXT,
    internal_classification_code=LONG,
    internal_classification_description=TEXT,
    attempt_completed=TEXT,
    law_category=TEXT,
    borough=TEXT,
    occurrence_location=TEXT,
    premise_type=TEXT,
    jurisdiction=TEXT,
    park_name=TEXT,
    housing_development=TEXT,
    housing_psa=TEXT,
    x_coord=DOUBLE,
    y_coord=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    patrol_borough=TEXT,
    station_name=TEXT,
    transit_district=TEXT,
    has_valid_nyc_coordinates=BOOLEAN,
)

STREET_SIGNALS = columns(
    unique_key=TEXT,
    signal_date=DATE,
    created_ts=TIMESTAMP,
    closed_ts=TIMESTAMP,
    borough=TEXT,
    incident_zip=TEXT,
    complaint_type=TEXT,
    descriptor=TEXT,
    status=TEXT,
    signal_category=TEXT,
    signal_weight=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    age_hours=LONG,
    is_open=BOOLEAN,
)

CLEAN_ALERTS = columns(
    snapshot_ts=TIMESTAMP,
    snapshot_date=DATE,
    feed_timestamp=TIMESTAMP,
    mode=TEXT,
    alert_id=TEXT,
    alert_type=TEXT,
    header_text=TEXT,
    route_ids=TEXT,
    route_id=TEXT,
    borough_hint=TEXT,
    alert_weight=LONG,
    active_start_ts=TIMESTAMP,
    active_end_ts=TIMESTAMP,
    created_at_ts=TIMESTAMP,
    updated_at_ts=TIMESTAMP,
    informed_entity_count=LONG,
)

RECENT_HISTORY = columns(
    recent_7d_incidents=LONG,
    recent_14d_incidents=LONG,
    recent_30d_incidents=LONG,
    recent_14d_severity_score=LONG,
)

BOROUGH_MEASURES = columns(
    total_population=DOUBLE,
    poverty_rate=DOUBLE,
    renter_share=DOUBLE,
    bachelors_or_higher_share=DOUBLE,
    approx_median_household_income=DOUBLE,
    approx_median_gross_rent=DOUBLE,
)

RISK_FEATURES = columns(
    columns(
        feature_date=DATE,
        borough=TEXT,
        hour=LONG,
        day_of_week=LONG,
        month=LONG,
        is_weekend=BOOLEAN,
        incident_count=LONG,
        crime_pressure_score=LONG,
        felony_count=LONG,
        misdemeanor_count=LONG,
        violation_count=LONG,
        felony_share=DOUBLE,
        misdemeanor_share=DOUBLE,
    ),
    RECENT_HISTORY,
    BOROUGH_MEASURES,
)

REQUEST_WINDOWS = columns(
    window_start=TIMESTAMP, window_end=TIMESTAMP, row_count=LONG, request_count=LONG
)

UNCOUNTED_REQUESTS = columns(
    unique_key=TEXT, created_date=TIMESTAMP, reason=TEXT, batch_id=LONG
)

CURRENT_REQUESTS = columns(RAW_REQUESTS, fetched_at=TIMESTAMP)

DAYS = columns(day=DATE)
