SELECT unique_key, complaint_created_date, complaint_type, agency, borough, is_eval,
    resolution_hours AS actual_resolution_hours,
    resolution_hours::DOUBLE AS predicted_resolution_hours
FROM resolution_features
