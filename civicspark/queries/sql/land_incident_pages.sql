WITH records AS (
    SELECT * EXCLUDE (body), unnest(items) AS r, generate_subscripts(items, 1) - 1 AS record_no
    FROM (SELECT *, try(json_extract(body, '$[*]')) AS items FROM incident_pages)
    WHERE source_dataset IN ('historic', 'ytd')
)
SELECT page_id, record_no, fetched_at, source_dataset,
    r->>'cmplnt_num' AS cmplnt_num,
    try_cast(r->>'cmplnt_fr_dt' AS TIMESTAMP) AS cmplnt_fr_dt,
    r->>'cmplnt_fr_tm' AS cmplnt_fr_tm,
    try_cast(r->>'cmplnt_to_dt' AS TIMESTAMP) AS cmplnt_to_dt,
    r->>'cmplnt_to_tm' AS cmplnt_to_tm,
    try_cast(regexp_extract(r->>'addr_pct_cd', '^[+-]?\d+$') AS BIGINT) AS addr_pct_cd,
    try_cast(r->>'rpt_dt' AS TIMESTAMP) AS rpt_dt,
    try_cast(regexp_extract(r->>'ky_cd', '^[+-]?\d+$') AS BIGINT) AS ky_cd,
    r->>'ofns_desc' AS ofns_desc,
    try_cast(regexp_extract(r->>'pd_cd', '^[+-]?\d+$') AS BIGINT) AS pd_cd,
    r->>'pd_desc' AS pd_desc,
    r->>'crm_atpt_cptd_cd' AS crm_atpt_cptd_cd,
    r->>'law_cat_cd' AS law_cat_cd,
    r->>'boro_nm' AS boro_nm,
    r->>'loc_of_occur_desc' AS loc_of_occur_desc,
    r->>'prem_typ_desc' AS prem_typ_desc,
    r->>'juris_desc' AS juris_desc,
    r->>'parks_nm' AS parks_nm,
    r->>'hadevelopt' AS hadevelopt,
    r->>'housing_psa' AS housing_psa,
    try_cast(r->>'x_coord_cd' AS DOUBLE) AS x_coord_cd,
    try_cast(r->>'y_coord_cd' AS DOUBLE) AS y_coord_cd,
    try_cast(r->>'latitude' AS DOUBLE) AS latitude,
    try_cast(r->>'longitude' AS DOUBLE) AS longitude,
    r->>'patrol_boro' AS patrol_boro,
    r->>'station_name' AS station_name,
    r->>'transit_district' AS transit_district
FROM records WHERE cmplnt_fr_dt >= window_start AND cmplnt_fr_dt < window_end
