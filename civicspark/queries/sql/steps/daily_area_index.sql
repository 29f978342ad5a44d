WITH parts AS (
    SELECT index_date, is_today, borough, latest_crime_day, latest_alert_day,
        coalesce(COLUMNS('_count|_ratio$|_score$'), 0)
    FROM daily_street_scores
    FULL JOIN daily_incident_scores USING (index_date, is_today, borough)
    FULL JOIN daily_transit_scores USING (index_date, is_today, borough)
), summed AS (
    SELECT parts.*, latest_signal_day,
        street_signal_score + crime_volume_score + late_night_score + transit_score AS raw_score
    FROM parts JOIN index_days USING (index_date)
), bounds AS (
    SELECT index_date, min(raw_score) AS lo, max(raw_score) AS hi FROM summed GROUP BY ALL
)
SELECT summed.*,
    if(hi = lo, 58 + ('0x' || left(md5(borough), 15))::BIGINT % 9,
        round(38 + 58 * ((raw_score - lo) / (hi - lo))))::BIGINT AS area_score
FROM summed JOIN bounds USING (index_date)
