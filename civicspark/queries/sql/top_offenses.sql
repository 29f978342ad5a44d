WITH periods AS (
    SELECT 'window' AS period, * FROM recent_incidents
    UNION ALL
    SELECT 'latest_day', * FROM incident_fact QUALIFY complaint_date = max(complaint_date) OVER ()
), counted AS (
    SELECT period,
        coalesce(offense_description, internal_classification_description, law_category,
            'UNSPECIFIED')
            AS offense_label,
        law_category, count(*) AS crime_count
    FROM periods GROUP BY ALL
)
SELECT period,
    row_number() OVER (
        PARTITION BY period ORDER BY crime_count DESC, offense_label, law_category NULLS FIRST
    ) AS rank,
    offense_label, law_category, crime_count
FROM counted QUALIFY rank <= 10
