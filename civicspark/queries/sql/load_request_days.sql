SELECT * FROM raw_requests AS stored
ANTI JOIN loaded_requests AS loaded ON stored.created_date::DATE = loaded.created_date::DATE
UNION ALL SELECT * FROM loaded_requests
