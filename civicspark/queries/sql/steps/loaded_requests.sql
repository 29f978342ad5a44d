-- The landed requests that end up in the raw table.
WITH sound_pages AS (
    SELECT page_id, dense_rank() OVER (ORDER BY fetched_at, window_start, window_end) AS turn
    FROM request_pages
    QUALIFY bool_and(json_valid(body)) OVER (PARTITION BY fetched_at, window_start, window_end)
)
SELECT * EXCLUDE (page_id, record_no, fetched_at, turn)
FROM land_request_pages JOIN sound_pages USING (page_id)
QUALIFY turn = max(turn) OVER (PARTITION BY created_date::DATE)
