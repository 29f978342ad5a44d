SELECT * FROM stream_recent_requests
WHERE window_end <= (
    SELECT max(created_date) - INTERVAL 1 HOUR FROM raw_requests
    WHERE created_date <= TIMESTAMP '2025-04-04 12:05'
)
