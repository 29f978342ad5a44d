WITH labeled AS (
    SELECT borough,
        unnest(['total', 'borough', 'law_category', 'day', 'weekday_hour']) AS section,
        unnest(['all', borough, law_category, complaint_date::VARCHAR,
            complaint_day_of_week || '-' || complaint_hour]) AS label
    FROM recent_incidents
)
SELECT 'all' AS scope, 'total' AS section, 'all' AS label, count(*) AS crime_count
FROM recent_incidents
UNION SELECT 'all', section, label, count(*) FROM labeled WHERE label IS NOT NULL GROUP BY ALL
UNION SELECT borough, section, label, count(*) FROM labeled WHERE label IS NOT NULL GROUP BY ALL
