SELECT
    unique_key,
    created_date::DATE AS complaint_created_date,
    created_date AS created_ts,
    closed_date AS closed_ts,
    upper(trim(agency, :white_space)) AS agency,
    upper(trim(complaint_type, :white_space)) AS complaint_type,
    coalesce(upper(trim(borough, :white_space)), 'UNKNOWN') AS borough,
    bbl,
    NULL::VARCHAR AS bin,
    latitude,
    longitude,
    incident_zip,
    incident_address,
    date_sub('hour', created_date, closed_date) AS resolution_hours
FROM (
    SELECT DISTINCT ON (unique_key) * FROM raw_requests ORDER BY ALL DESC NULLS LAST
)
