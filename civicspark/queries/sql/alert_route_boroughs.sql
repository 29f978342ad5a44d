SELECT mode, route_id, borough_hint, count(DISTINCT alert_id) AS alert_count
FROM placed_alerts GROUP BY ALL
