SELECT offense_description, law_category, borough, count(*) AS crime_count
FROM incident_fact GROUP BY ALL
