SELECT
    row_number() OVER (
        ORDER BY count(*) DESC, incident_address, borough, complaint_type NULLS FIRST
    ) AS rank,
    incident_address, borough, complaint_type, count(*) AS complaint_count
FROM request_fact WHERE lower(incident_address) = '4100 quillmarrow avenue'
GROUP BY incident_address, borough, complaint_type QUALIFY rank <= 50
