SELECT * EXCLUDE (index_date, is_today) FROM daily_category_stats WHERE is_today
