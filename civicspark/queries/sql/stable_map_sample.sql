SELECT complaint_id, ('0x' || left(md5(complaint_id), 15))::BIGINT AS sample_hash, source_dataset,
    complaint_date, borough, law_category, offense_description, premise_type, latitude, longitude
FROM recent_incidents ORDER BY sample_hash NULLS FIRST, complaint_id LIMIT 1500
