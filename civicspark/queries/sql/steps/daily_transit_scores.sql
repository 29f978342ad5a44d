WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY index_date, borough_hint
        ORDER BY mode <> 'subway', mode <> 'bus', alert_weight DESC, updated_at_ts DESC, alert_id,
            route_id
    ) AS place
    FROM index_days JOIN clean_alerts ON snapshot_date = latest_alert_day
    WHERE borough_hint <> 'NYC'
)
SELECT index_date, is_today, borough_hint AS borough, latest_alert_day,
    count(DISTINCT alert_id) AS transit_alert_count,
    count(DISTINCT alert_id) FILTER (mode = 'subway') AS subway_alert_count,
    count(DISTINCT alert_id) FILTER (mode = 'bus') AS bus_alert_count,
    count(DISTINCT route_id) AS affected_route_count,
    least((sum(alert_weight) + 1) // 2, 20)::BIGINT AS transit_score,
    first(mode ORDER BY place) AS top_transit_mode,
    first(route_id ORDER BY place) AS top_transit_route,
    first(alert_type ORDER BY place) AS top_transit_alert_type,
    first(header_text ORDER BY place) AS top_transit_header
FROM placed GROUP BY ALL
