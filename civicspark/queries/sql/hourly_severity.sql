SELECT complaint_date AS feature_date, borough, complaint_hour AS hour,
    count(*) AS incident_count,
    count(*) + 2 * count(*) FILTER (law_category = 'FELONY')
        + count(*) FILTER (law_category = 'MISDEMEANOR') AS crime_pressure_score,
    count(*) FILTER (law_category = 'FELONY') AS felony_count,
    count(*) FILTER (law_category = 'MISDEMEANOR') AS misdemeanor_count,
    count(*) FILTER (law_category = 'VIOLATION') AS violation_count
FROM incident_fact GROUP BY ALL
