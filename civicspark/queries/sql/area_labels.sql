WITH featured AS (
    SELECT borough, string_split(ranked_categories, ',') AS names,
        coalesce(list_position(['MANHATTAN', 'QUEENS', 'BRONX', 'STATEN ISLAND'], borough), 0) AS i,
        names[1 + i % len(names)] AS signal_category
    FROM signal_borough_rollup
), seeded AS (
    SELECT borough, area_score, borough || coalesce(latest_signal_day::VARCHAR, 'none') AS seed
    FROM area_index
)
SELECT borough, area_score,
    CASE WHEN area_score < 38 THEN 'LOW' WHEN area_score < 62 THEN 'MODERATE'
        WHEN area_score < 82 THEN 'ELEVATED' ELSE 'HIGH' END AS band,
    signal_category AS top_signal_category,
    latest_count AS top_signal_count,
    round(spike_ratio::DECIMAL(18, 11), 2)::DOUBLE AS top_signal_spike_ratio,
    COLUMNS('^example_(.*)') AS "top_\1",
    ('0x' || left(md5(seed), 15))::BIGINT % 5 AS stamp_index,
    ('0x' || left(md5('advice-' || seed), 15))::BIGINT % 5 AS advice_index
FROM seeded
LEFT JOIN featured USING (borough)
LEFT JOIN signal_category_stats USING (borough, signal_category)
