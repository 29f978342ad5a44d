SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor,
    incident_zip, incident_address, borough, bbl, NULL::VARCHAR AS bin, latitude, longitude
FROM raw_requests
