WITH bounds AS (
    SELECT min(complaint_date) AS first_day, max(complaint_date) AS latest_day,
        max(least(complaint_date, DATE '2025-04-04')) AS window_end
    FROM incident_fact
)
SELECT greatest(first_day, window_end - 89) AS window_start, window_end, latest_day,
    (SELECT count(*) FROM recent_incidents) AS crime_count
FROM bounds
