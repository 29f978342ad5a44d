SELECT borough, incident_zip FROM request_fact GROUP BY ALL
