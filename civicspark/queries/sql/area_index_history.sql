SELECT index_date, borough, street_signal_score, crime_volume_score, late_night_score,
    transit_score, raw_score, area_score
FROM daily_area_index
