WITH choices AS (
    SELECT 1 AS tier, borough AS slice_name, 'borough' AS basis FROM recent_incidents
    WHERE borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
    UNION ALL SELECT 2, law_category, 'law_category' FROM recent_incidents
    WHERE law_category IS NOT NULL
    UNION ALL SELECT 3, 'All events', 'window' FROM recent_incidents
)
SELECT slice_name, basis, count(*) AS crime_count, count(*) / sum(count(*)) OVER () AS share
FROM choices WHERE tier = (SELECT min(tier) FROM choices) GROUP BY slice_name, basis
