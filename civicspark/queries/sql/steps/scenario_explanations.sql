-- All of a score's explanation but the wording of its headline.
WITH factors AS (
    SELECT scenario_id, score, unnest(range(5)) AS place,
        unnest(['baseline', 'area', 'route', 'comfort', 'behavior']) AS name,
        unnest([baseline_points, area_points, route_points, comfort_points, behavior_points])
            AS points
    FROM scenario_scorecard WHERE score IS NOT NULL
), listed AS (
    SELECT scenario_id, score, string_agg(points, ',' ORDER BY place) AS receipt,
        string_agg(name, ',' ORDER BY abs(points) DESC, place) AS top_factors
    FROM factors GROUP BY ALL
)
SELECT scenario_id, score, receipt, top_factors,
    CASE
        WHEN group_context IN ('solo-mission', 'lone-wolf-2am') THEN 'alone'
        WHEN awareness IN ('vibing-not-observing', 'main-character-energy') THEN 'low_awareness'
        WHEN time_range IS NULL OR time_range IN ('late-night-decisions',
            'you-should-probably-be-home')
            THEN 'late_hours'
        ELSE 'default'
    END AS headline_kind
FROM risk_scenarios LEFT JOIN listed USING (scenario_id)
