SELECT complaint_date, borough, law_category, offense_description, count(*) AS crime_count
FROM incident_fact GROUP BY ALL
