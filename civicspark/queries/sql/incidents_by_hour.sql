SELECT complaint_hour, borough, law_category, count(*) AS crime_count
FROM incident_fact GROUP BY ALL
