SELECT borough, latest_signal_day, latest_crime_day, latest_alert_day, street_signal_count_24h,
    street_signal_count_7d, avg_spike_ratio, open_ratio, crime_count_90d,
    late_night_crime_count_90d, transit_alert_count, subway_alert_count, bus_alert_count,
    affected_route_count,
    street_signal_score, crime_volume_score, late_night_score, transit_score, raw_score, area_score
FROM daily_area_index WHERE is_today
