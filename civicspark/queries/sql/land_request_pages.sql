WITH records AS (
    SELECT * EXCLUDE (body), unnest(items) AS r, generate_subscripts(items, 1) - 1 AS record_no
    FROM (SELECT *, try(json_extract(body, '$[*]')) AS items FROM request_pages)
)
SELECT page_id, record_no, fetched_at,
    r->>'unique_key' AS unique_key,
    try_cast(r->>'created_date' AS TIMESTAMP) AS created_date,
    try_cast(r->>'closed_date' AS TIMESTAMP) AS closed_date,
    r->>'agency' AS agency,
    r->>'agency_name' AS agency_name,
    r->>'complaint_type' AS complaint_type,
    r->>'descriptor' AS descriptor,
    r->>'location_type' AS location_type,
    r->>'incident_zip' AS incident_zip,
    r->>'incident_address' AS incident_address,
    r->>'street_name' AS street_name,
    r->>'cross_street_1' AS cross_street_1,
    r->>'cross_street_2' AS cross_street_2,
    r->>'address_type' AS address_type,
    r->>'city' AS city,
    r->>'status' AS status,
    r->>'resolution_description' AS resolution_description,
    try_cast(r->>'resolution_action_updated_date' AS TIMESTAMP) AS resolution_action_updated_date,
    r->>'community_board' AS community_board,
    try_cast(regexp_extract(r->>'council_district', '^[+-]?\d+$') AS BIGINT) AS council_district,
    r->>'bbl' AS bbl,
    r->>'borough' AS borough,
    try_cast(r->>'latitude' AS DOUBLE) AS latitude,
    try_cast(r->>'longitude' AS DOUBLE) AS longitude,
    r->>'open_data_channel_type' AS open_data_channel_type
FROM records WHERE created_date >= window_start AND created_date < window_end
