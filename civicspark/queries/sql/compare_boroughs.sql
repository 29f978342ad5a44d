SELECT borough, count(*) AS complaints, avg(resolution_hours) AS avg_resolution_hours
FROM request_fact WHERE borough IN ('BROOKLYN', 'QUEENS') GROUP BY ALL
