WITH total AS (
    SELECT count(*) AS row_count FROM recent_incidents
), busiest AS (
    SELECT borough AS top_borough, count(*) AS top_borough_count FROM recent_incidents
    WHERE borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
    GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 1
), highest AS (
    SELECT borough AS top_rate_borough, crime_rate_per_100k AS top_rate FROM incident_rate_per_100k
    ORDER BY coalesce(top_rate, 0) DESC, borough LIMIT 1
), peak AS (
    SELECT complaint_day_of_week AS peak_day_of_week, complaint_hour AS peak_hour,
        count(*) AS peak_count
    FROM recent_incidents GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 1
), leads (tier, lead_kind, lead_label, lead_count) AS (
    SELECT rank, 'offense', offense_label, crime_count FROM top_offenses
    WHERE period = 'latest_day'
        AND offense_label NOT IN ('UNSPECIFIED', 'NULL', '(NULL)', 'UNKNOWN')
    UNION ALL SELECT 11, 'law_category', law_category, count(*) FROM recent_incidents
    WHERE law_category IS NOT NULL GROUP BY law_category
    UNION ALL SELECT 12, 'borough', * FROM busiest
    UNION ALL SELECT 13, 'window', 'All events', * FROM total
), first_lead AS (
    SELECT * EXCLUDE (tier) FROM leads ORDER BY tier, lead_count DESC, lead_label LIMIT 1
)
SELECT * FROM total
POSITIONAL JOIN busiest POSITIONAL JOIN highest POSITIONAL JOIN peak POSITIONAL JOIN first_lead
