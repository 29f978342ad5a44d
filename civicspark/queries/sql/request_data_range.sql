-- A folder of input tables has no published fact, so the raw table answers.
SELECT 'bronze' AS source, min(created_date)::DATE AS min_day, max(created_date)::DATE AS max_day,
    count(*) AS row_count
FROM raw_requests HAVING count(*) > 0
