SELECT 'request_fact' AS table_name, count(*) AS row_count,
    min(complaint_created_date) AS first_day, max(complaint_created_date) AS last_day
    FROM request_fact
UNION ALL SELECT 'incident_fact', count(*), min(complaint_date), max(complaint_date)
    FROM incident_fact
UNION ALL SELECT 'street_signals', count(*), min(signal_date), max(signal_date) FROM street_signals
UNION ALL SELECT 'clean_alerts', count(*), min(snapshot_date), max(snapshot_date) FROM clean_alerts
UNION ALL SELECT 'clean_census', count(*), NULL, NULL FROM clean_census
UNION ALL SELECT 'clean_crosswalk', count(*), NULL, NULL FROM clean_crosswalk
UNION ALL SELECT 'dim_building', count(*), NULL, NULL FROM dim_building
UNION ALL SELECT 'dim_request_type', count(*), NULL, NULL FROM dim_request_type
UNION ALL SELECT 'dim_geo', count(*), NULL, NULL FROM dim_geo
UNION ALL SELECT 'request_volume_daily', count(*), min(complaint_created_date),
    max(complaint_created_date) FROM request_volume_daily
UNION ALL SELECT 'incidents_by_borough_day', count(*), min(complaint_date), max(complaint_date)
    FROM incidents_by_borough_day
UNION ALL SELECT 'incidents_by_hour', count(*), NULL, NULL FROM incidents_by_hour
UNION ALL SELECT 'offense_totals', count(*), NULL, NULL FROM offense_totals
UNION ALL SELECT 'neighborhood_demographics', count(*), NULL, NULL FROM neighborhood_demographics
UNION ALL SELECT 'area_index', count(*), NULL, NULL FROM area_index
UNION ALL SELECT 'risk_features', count(*), min(feature_date), max(feature_date) FROM risk_features
UNION ALL SELECT 'resolution_features', count(*), min(complaint_created_date),
    max(complaint_created_date) FROM resolution_features
