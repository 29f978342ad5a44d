SELECT * EXCLUDE (borough) FROM request_volume_daily
WHERE borough = 'BRONX' AND complaint_created_date BETWEEN '2025-01-05' AND '2025-04-04'
