WITH latest AS (
    SELECT borough, hour, feature_date AS latest_day, COLUMNS('^recent_') FROM risk_features
    QUALIFY feature_date = max(feature_date) OVER (PARTITION BY borough)
), offenses AS (
    SELECT borough, offense_description AS name, count(*) AS n
    FROM incident_fact JOIN (SELECT DISTINCT borough, latest_day FROM latest) USING (borough)
    WHERE complaint_date BETWEEN latest_day - 13 AND latest_day AND offense_description IS NOT NULL
    GROUP BY ALL
), ordered AS (
    SELECT borough, list({'name': name, 'n': n} ORDER BY n DESC, name) AS top FROM offenses
    GROUP BY ALL
)
SELECT scenario_id, borough, hour, latest.* EXCLUDE (borough, hour),
    top[1].name AS offense_1, top[1].n AS offense_1_count,
    top[2].name AS offense_2, top[2].n AS offense_2_count,
    top[3].name AS offense_3, top[3].n AS offense_3_count
FROM resolve_scenarios LEFT JOIN latest USING (borough, hour) LEFT JOIN ordered USING (borough)
