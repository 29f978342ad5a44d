SELECT row_number() OVER (ORDER BY avg(resolution_hours), borough, complaint_type NULLS FIRST)
    AS rank,
    borough, complaint_type, count(*) AS request_count,
    avg(resolution_hours) AS avg_resolution_hours
FROM resolution_features WHERE unique_key IS NOT NULL
GROUP BY borough, complaint_type QUALIFY rank <= 25
