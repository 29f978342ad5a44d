SELECT * EXCLUDE (index_date, is_today) FROM daily_transit_scores WHERE is_today
