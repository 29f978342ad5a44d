SELECT 1092000::BIGINT AS combinations, -67::BIGINT AS swing_min, 103::BIGINT AS swing_max,
    -64::BIGINT AS raw_min, 159::BIGINT AS raw_max, count(*) AS scenario_count,
    min(behavior_points + comfort_points) AS observed_swing_min,
    max(behavior_points + comfort_points) AS observed_swing_max
FROM scenario_option_points JOIN scenario_comfort_points USING (scenario_id)
