WITH usable AS (
    SELECT rpt_dt AS reported_ts,
        cmplnt_fr_dt::DATE + coalesce(CASE WHEN regexp_full_match(cmplnt_fr_tm, '\d\d?:\d\d?:\d\d?')
            THEN try_strptime(cmplnt_fr_tm, '%H:%M:%S')::TIME END, TIME '00:00:00') AS began,
        *
    FROM raw_incidents
    WHERE cmplnt_fr_dt IS NOT NULL
        AND upper(trim(boro_nm, :white_space)) NOT IN ('', '(NULL)', 'NULL', 'N/A', 'UNKNOWN')
        AND latitude BETWEEN 40.45 AND 40.95 AND longitude BETWEEN -74.30 AND -73.65
), winners AS (
    SELECT DISTINCT ON (cmplnt_num) * FROM usable ORDER BY ALL DESC NULLS LAST
)
SELECT
    cmplnt_num AS complaint_id,
    source_dataset,
    began AS complaint_start_ts,
    cmplnt_to_dt::DATE + coalesce(CASE WHEN regexp_full_match(cmplnt_to_tm, '\d\d?:\d\d?:\d\d?')
        THEN try_strptime(cmplnt_to_tm, '%H:%M:%S')::TIME END, TIME '00:00:00') AS complaint_end_ts,
    reported_ts,
    began::DATE AS complaint_date,
    year(began) AS complaint_year,
    month(began) AS complaint_month,
    dayofweek(began) + 1 AS complaint_day_of_week,
    hour(began) AS complaint_hour,
    addr_pct_cd AS precinct,
    ky_cd AS offense_code,
    nullif(upper(trim(ofns_desc, :white_space)), '') AS offense_description,
    pd_cd AS internal_classification_code,
    nullif(upper(trim(pd_desc, :white_space)), '') AS internal_classification_description,
    nullif(upper(trim(crm_atpt_cptd_cd, :white_space)), '') AS attempt_completed,
    nullif(upper(trim(law_cat_cd, :white_space)), '') AS law_category,
    upper(trim(boro_nm, :white_space)) AS borough,
    nullif(upper(trim(loc_of_occur_desc, :white_space)), '') AS occurrence_location,
    nullif(upper(trim(prem_typ_desc, :white_space)), '') AS premise_type,
    nullif(upper(trim(juris_desc, :white_space)), '') AS jurisdiction,
    nullif(upper(trim(parks_nm, :white_space)), '') AS park_name,
    nullif(upper(trim(hadevelopt, :white_space)), '') AS housing_development,
    nullif(upper(trim(housing_psa, :white_space)), '') AS housing_psa,
    x_coord_cd AS x_coord,
    y_coord_cd AS y_coord,
    latitude,
    longitude,
    nullif(upper(trim(patrol_boro, :white_space)), '') AS patrol_borough,
    nullif(upper(trim(station_name, :white_space)), '') AS station_name,
    nullif(upper(trim(transit_district, :white_space)), '') AS transit_district,
    true AS has_valid_nyc_coordinates
FROM winners
