WITH copies AS (
    SELECT * EXCLUDE (page_id, record_no) FROM land_request_pages
    WHERE fetched_at::DATE - created_date::DATE BETWEEN 1 AND 7
    UNION ALL SELECT NULL, * FROM raw_requests
)
SELECT * EXCLUDE (fetched_at), fetched_at
FROM (SELECT DISTINCT ON (unique_key) * FROM copies ORDER BY ALL DESC NULLS LAST)
