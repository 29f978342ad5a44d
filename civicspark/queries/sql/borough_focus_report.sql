WITH volumes AS (
    SELECT borough, count(complaint_date) AS n,
        n > 0 AND borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND') AS proper
    FROM (SELECT DISTINCT borough FROM incident_fact) LEFT JOIN recent_incidents USING (borough)
    GROUP BY borough
), peaks AS (
    SELECT DISTINCT ON (borough) borough, complaint_day_of_week AS peak_day_of_week,
        complaint_hour AS peak_hour, count(*) AS peak_count
    FROM recent_incidents GROUP BY ALL ORDER BY 1, 4 DESC, 2, 3
), categories AS (
    SELECT borough, law_category, count(*) AS n FROM recent_incidents
    WHERE law_category IS NOT NULL GROUP BY ALL
), newest AS (
    SELECT * FROM incident_fact QUALIFY complaint_date = max(complaint_date) OVER ()
), offenses AS (
    SELECT borough, law_category, count(*) AS n,
        coalesce(offense_description, internal_classification_description, law_category,
            'UNSPECIFIED') AS label
    FROM (
        FROM newest
        UNION ALL FROM recent_incidents WHERE borough NOT IN (SELECT borough FROM newest)
    ) GROUP BY ALL
), first_ten AS (
    SELECT *, row_number() OVER (
        PARTITION BY borough ORDER BY n DESC, label, law_category NULLS FIRST
    ) AS place
    FROM offenses QUALIFY place <= 10
), leads (borough, tier, lead_kind, lead_label, lead_count) AS (
    SELECT borough, place, 'offense', label, n FROM first_ten
    WHERE label NOT IN ('UNSPECIFIED', 'NULL', '(NULL)', 'UNKNOWN')
    UNION ALL SELECT borough, 11, 'law_category', law_category, n FROM categories
    UNION ALL SELECT borough, 12, 'borough', borough, n FROM volumes WHERE proper
    UNION ALL SELECT borough, 13, 'window', 'All events', n FROM volumes
), first_leads AS (
    SELECT DISTINCT ON (borough) * FROM leads ORDER BY borough, tier, lead_count DESC, lead_label
)
SELECT borough, n AS crime_count, total_population, crime_rate_per_100k,
    CASE WHEN proper THEN 'borough'
        WHEN borough IN (SELECT borough FROM categories) THEN 'law_category'
        WHEN n > 0 THEN 'window' END AS mix_basis,
    peak_day_of_week, peak_hour, peak_count, lead_kind, lead_label, lead_count
FROM volumes
LEFT JOIN incident_rate_per_100k USING (borough)
LEFT JOIN peaks USING (borough)
LEFT JOIN first_leads USING (borough)
