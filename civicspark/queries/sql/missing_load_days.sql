WITH present (table_name, day) AS (
    SELECT 'raw_requests', created_date::DATE FROM raw_requests
    UNION SELECT 'raw_incidents', cmplnt_fr_dt::DATE FROM raw_incidents
    UNION SELECT 'raw_alerts', snapshot_ts::DATE FROM raw_alerts
), absent AS (
    SELECT table_name, unnest(generate_series(min(day), DATE '2025-04-03', INTERVAL 1 DAY))::DATE
        AS day
    FROM present GROUP BY table_name
    EXCEPT SELECT * FROM present
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY table_name ORDER BY day))::INTEGER AS run
    FROM absent
)
SELECT table_name, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days,
    max(day) = DATE '2025-04-03' AS is_trailing
FROM runs GROUP BY table_name, run
