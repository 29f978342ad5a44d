WITH grid AS (
    SELECT borough, unnest((
        SELECT generate_series(min(complaint_date), max(complaint_date), INTERVAL 1 DAY)
        FROM incident_fact
    ))::DATE AS day
    FROM (SELECT DISTINCT borough FROM incident_fact)
), earlier AS (
    SELECT day, grid.borough, day - feature_date AS age, incident_count, crime_pressure_score
    FROM grid LEFT JOIN hourly_severity AS hours
        ON hours.borough = grid.borough AND feature_date BETWEEN day - 30 AND day - 1
)
SELECT day AS feature_date, borough,
    sum(if(age <= 7, incident_count, 0))::BIGINT AS recent_7d_incidents,
    sum(if(age <= 14, incident_count, 0))::BIGINT AS recent_14d_incidents,
    sum(if(age <= 30, incident_count, 0))::BIGINT AS recent_30d_incidents,
    sum(if(age <= 14, crime_pressure_score, 0))::BIGINT AS recent_14d_severity_score
FROM earlier GROUP BY ALL
