WITH filled AS (
    SELECT scenario_id, coalesce(time_range, 'late-night-decisions') AS hours,
        coalesce(environment, 'bright-busy') AS around, coalesce(movement, 'busy-avenue') AS way,
        coalesce(group_context, 'with-a-friend') AS party
    FROM risk_scenarios
)
SELECT scenario_id,
    CASE hours WHEN 'sun-still-doing-its-job' THEN -22 WHEN 'after-work-wander' THEN -12
        WHEN 'late-night-decisions' THEN 3 WHEN 'you-should-probably-be-home' THEN 9
        ELSE 0 END::BIGINT AS time_points,
    - 7 * (around = 'bright-busy')::BIGINT
        - 5 * (way = 'busy-avenue')::BIGINT
        - 3 * (way = 'transit-hub')::BIGINT
        - 6 * (party IN ('group-energy', 'tour-squad'))::BIGINT
        - 9 * (around = 'crowded-chaos'
            AND party IN ('with-a-friend', 'pair-outing', 'group-energy', 'tour-squad'))::BIGINT
        + 5 * (around = 'sketchy-quiet' AND party IN ('solo-mission', 'lone-wolf-2am'))::BIGINT
        AS witness_points,
    time_points + witness_points AS comfort_points
FROM filled
