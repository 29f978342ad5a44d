SELECT * EXCLUDE (index_date, is_today) FROM daily_incident_scores WHERE is_today
