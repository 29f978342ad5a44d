WITH judged AS (
    SELECT source_dataset,
        CASE
            WHEN cmplnt_fr_dt IS NULL THEN 'no_start'
            WHEN (latitude BETWEEN 40.45 AND 40.95 AND longitude BETWEEN -74.30 AND -73.65)
                IS NOT TRUE THEN 'off_map'
            WHEN coalesce(upper(trim(boro_nm, :white_space)), '')
                IN ('', '(NULL)', 'NULL', 'N/A', 'UNKNOWN') THEN 'no_borough'
        END AS reason
    FROM raw_incidents
), counted AS (
    SELECT source_dataset, count(*) AS raw_rows,
        count(*) FILTER (reason = 'no_start') AS no_start,
        count(*) FILTER (reason = 'off_map') AS off_map,
        count(*) FILTER (reason = 'no_borough') AS no_borough
    FROM judged GROUP BY ALL
), winners AS (
    SELECT source_dataset, count(*) AS n FROM incident_fact GROUP BY ALL
)
SELECT counted.*, raw_rows - no_start - off_map - no_borough - coalesce(n, 0) AS superseded,
    coalesce(n, 0) AS kept
FROM counted LEFT JOIN winners USING (source_dataset)
