-- Every day of the index's history, with the latest day that each source had by then.
WITH dated AS (
    SELECT DISTINCT 'signals' AS source, signal_date AS day FROM street_signals
    UNION SELECT 'incidents', complaint_date FROM incident_fact
    UNION SELECT 'alerts', snapshot_date FROM clean_alerts
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS index_date
    FROM dated
)
SELECT index_date,
    index_date = (SELECT max(day) FROM dated) AS is_today,
    max(day) FILTER (source = 'signals') AS latest_signal_day,
    max(day) FILTER (source = 'incidents') AS latest_crime_day,
    max(day) FILTER (source = 'alerts') AS latest_alert_day
FROM calendar JOIN dated ON day <= index_date GROUP BY index_date
