SELECT complaint_hour, law_category, count(*) AS crime_count FROM recent_incidents GROUP BY ALL
