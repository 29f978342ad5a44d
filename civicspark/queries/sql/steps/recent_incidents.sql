SELECT * FROM incident_fact
WHERE (SELECT least(max(complaint_date), DATE '2025-04-04') FROM incident_fact) - complaint_date
    BETWEEN 0 AND 89
