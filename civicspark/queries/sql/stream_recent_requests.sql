SELECT time_bucket(INTERVAL 5 MINUTE, created_date) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS row_count, count(DISTINCT unique_key) AS request_count
FROM raw_requests WHERE created_date IS NOT NULL GROUP BY ALL
