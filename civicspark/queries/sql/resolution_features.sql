SELECT unique_key, complaint_created_date, month(complaint_created_date) AS month_of_year,
    dayofweek(complaint_created_date) + 1 AS day_of_week, borough, complaint_type, agency,
    resolution_hours, complaint_created_date >= DATE '2025-02-03' AS is_eval
FROM request_fact WHERE resolution_hours BETWEEN 0 AND 2159
