SELECT complaint_type FROM request_fact WHERE complaint_type IS NOT NULL GROUP BY ALL
