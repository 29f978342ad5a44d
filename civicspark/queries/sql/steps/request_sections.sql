-- The request dashboard as each of its two sources would give it.
WITH both_sources (source, day, borough, kind) AS (
    SELECT 'gold', complaint_created_date, borough, complaint_type FROM request_fact
    UNION ALL SELECT 'bronze', created_date::DATE, borough, complaint_type FROM raw_requests
), recent AS (
    SELECT * FROM both_sources WHERE day BETWEEN '2025-01-05' AND '2025-04-04'
)
SELECT 'total' AS section, 'all' AS label, source, count(day) AS complaint_count
FROM (VALUES ('gold'), ('bronze')) AS sources (source) LEFT JOIN recent USING (source) GROUP BY ALL
UNION ALL SELECT 'borough', borough, source, count(*) FROM recent WHERE borough IS NOT NULL
GROUP BY ALL
UNION ALL SELECT 'day', day::VARCHAR, source, count(*) FROM recent GROUP BY ALL
UNION ALL SELECT 'top_type', kind, source, count(*) FROM recent WHERE kind IS NOT NULL
GROUP BY kind, source QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC,
    kind) <= 8
