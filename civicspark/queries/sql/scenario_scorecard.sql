WITH means AS (
    SELECT borough, hour, sum(crime_pressure_score) / count(*) AS pressure,
        arg_max(recent_14d_incidents, feature_date) AS recent
    FROM risk_features GROUP BY ALL
), areas AS (
    SELECT borough, hour, pressure,
        least(greatest(round_even(3.35 * pressure, 0), 1), 34)::BIGINT AS baseline_points,
        (least(round_even(0.92 * pressure, 0), 7) + least(recent // 720, 5))::BIGINT AS area_points
    FROM means
)
SELECT scenario_id, borough, hour, pressure, baseline_points, area_points, route_points,
    comfort_points, behavior_points,
    baseline_points + area_points + route_points + comfort_points + behavior_points AS raw_points,
    CASE WHEN raw_points IS NOT NULL THEN
        least(greatest(round_even(1 + 98 * ((raw_points + 64) / 223), 0), 1), 99)::BIGINT END
            AS score,
    CASE WHEN score >= 86 THEN 'VERY HIGH' WHEN score >= 64 THEN 'HIGH'
        WHEN score >= 40 THEN 'MEDIUM' WHEN score >= 1 THEN 'LOW' END AS category
FROM resolve_scenarios
JOIN scenario_option_points USING (scenario_id)
JOIN scenario_comfort_points USING (scenario_id)
LEFT JOIN areas USING (borough, hour)
