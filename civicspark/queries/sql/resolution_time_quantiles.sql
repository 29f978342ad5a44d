WITH sorted AS (
    SELECT agency, complaint_type, count(*) AS request_count,
        list(resolution_hours ORDER BY resolution_hours) AS hours
    FROM resolution_features GROUP BY ALL
)
SELECT * EXCLUDE (hours),
    hours[(50 * request_count + 99) // 100] AS p50_hours,
    hours[(90 * request_count + 99) // 100] AS p90_hours,
    hours[(99 * request_count + 99) // 100] AS p99_hours
FROM sorted
