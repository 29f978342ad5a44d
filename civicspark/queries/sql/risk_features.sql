WITH grid AS (
    SELECT *, unnest(range(24)) AS hour FROM trailing_incident_history
    WHERE feature_date >= (SELECT min(complaint_date) + 30 FROM incident_fact)
)
SELECT feature_date, borough, hour, dayofweek(feature_date) + 1 AS day_of_week,
    month(feature_date) AS month, isodow(feature_date) >= 6 AS is_weekend,
    coalesce(COLUMNS('_count$|^crime_pressure_score$'), 0),
    felony_count / incident_count AS felony_share,
    misdemeanor_count / incident_count AS misdemeanor_share,
    COLUMNS('^recent_'),
    borough_demographics.* EXCLUDE (borough)
FROM grid
LEFT JOIN hourly_severity USING (feature_date, borough, hour)
LEFT JOIN borough_demographics USING (borough)
