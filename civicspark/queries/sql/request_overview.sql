SELECT * FROM request_sections
WHERE source = CASE
    WHEN EXISTS (SELECT * FROM request_sections WHERE source = 'gold' AND complaint_count > 0)
    THEN 'gold' ELSE 'bronze'
END
