WITH counted AS (
    SELECT day::DATE AS day,
        (SELECT count(*) FROM raw_requests WHERE created_date::DATE = day) AS rows_before,
        (SELECT count(*) FROM loaded_requests WHERE created_date::DATE = day) AS rows_loaded,
        (SELECT count(*) FROM load_request_days WHERE created_date::DATE = day) AS rows_after
    FROM generate_series(DATE '2024-12-01', DATE '2024-12-07', INTERVAL 1 DAY) AS days (day)
)
SELECT *, (sum(rows_loaded) OVER ())::BIGINT AS total_rows_loaded FROM counted
