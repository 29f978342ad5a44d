SELECT complaint_created_date, borough, complaint_type, count(*) AS complaint_count
FROM request_fact GROUP BY ALL
