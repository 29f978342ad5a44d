WITH winners AS (
    SELECT DISTINCT ON (snapshot_ts::DATE, mode, alert_id, route_id, borough_hint)
        updated_at_ts AS recency, *
    FROM placed_alerts ORDER BY ALL DESC NULLS LAST
)
SELECT snapshot_ts, snapshot_ts::DATE AS snapshot_date, feed_timestamp, mode, alert_id,
    coalesce(nullif(trim(alert_type, :white_space), ''), 'Service Alert') AS alert_type,
    header_text, route_ids, route_id, borough_hint,
    CASE
        WHEN alert_type ILIKE '%delay%' THEN 8
        WHEN alert_type ILIKE '%planned%' THEN 3
        WHEN alert_type ILIKE '%service change%' THEN 6
        WHEN regexp_matches(lower(header_text), 'suspended|no train|no bus') THEN 10
        ELSE 5
    END::BIGINT AS alert_weight,
    active_start_ts, active_end_ts, created_at_ts, updated_at_ts, informed_entity_count
FROM winners
