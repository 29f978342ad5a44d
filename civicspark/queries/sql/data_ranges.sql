SELECT 'incidents' AS dataset, min(complaint_date) AS min_day, max(complaint_date) AS max_day,
    count(*) AS row_count
FROM incident_fact
UNION ALL
SELECT 'requests', min(complaint_created_date), max(complaint_created_date), count(*)
FROM request_fact
