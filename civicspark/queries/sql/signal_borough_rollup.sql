SELECT * EXCLUDE (index_date, is_today) FROM daily_street_scores WHERE is_today
