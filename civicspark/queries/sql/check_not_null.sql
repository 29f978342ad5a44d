WITH filled AS (
    SELECT 'request_fact' AS table_name, count(*) AS checked_rows,
        count(COLUMNS(['unique_key', 'complaint_created_date'])) FROM request_fact
    UNION ALL BY NAME SELECT 'street_signals' AS table_name, count(*) AS checked_rows,
        count(COLUMNS(['unique_key', 'signal_date', 'signal_category'])) FROM street_signals
    UNION ALL BY NAME SELECT 'clean_alerts' AS table_name, count(*) AS checked_rows,
        count(COLUMNS(['alert_id', 'snapshot_date', 'borough_hint'])) FROM clean_alerts
    UNION ALL BY NAME SELECT 'area_index' AS table_name, count(*) AS checked_rows,
        count(COLUMNS(['borough', 'area_score'])) FROM area_index
    UNION ALL BY NAME SELECT 'incident_fact' AS table_name, count(*) AS checked_rows,
        count(COLUMNS(['complaint_id', 'complaint_date'])) FROM incident_fact
    UNION ALL BY NAME SELECT 'clean_census' AS table_name, count(*) AS checked_rows,
        count(COLUMNS(['tract_geoid'])) FROM clean_census
    UNION ALL BY NAME SELECT 'clean_crosswalk' AS table_name, count(*) AS checked_rows,
        count(COLUMNS(['tract_geoid', 'nta_code'])) FROM clean_crosswalk
    UNION ALL BY NAME SELECT 'neighborhood_demographics' AS table_name, count(*) AS checked_rows,
        count(COLUMNS(['nta_code'])) FROM neighborhood_demographics
    UNION ALL BY NAME SELECT 'risk_features' AS table_name, count(*) AS checked_rows,
        count(COLUMNS(['feature_date', 'borough', 'hour', 'crime_pressure_score']))
        FROM risk_features
)
SELECT table_name, column_name, checked_rows, checked_rows - present AS null_rows,
    null_rows = 0 AS passed
FROM filled UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, checked_rows))))
