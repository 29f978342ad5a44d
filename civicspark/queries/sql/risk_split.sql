WITH spanned AS (
    SELECT *, max(feature_date) OVER () AS last_day, min(feature_date) OVER () AS first_day,
        md5(feature_date || '|' || borough || '|' || hour) AS digest
    FROM risk_features
)
SELECT feature_date, borough, hour, crime_pressure_score,
    if(last_day - first_day >= 60, 'time', 'hash') AS split_rule,
    if(split_rule = 'time', feature_date >= last_day - 30,
        ('0x' || left(digest, 15))::BIGINT % 5 = 0)
        AS is_eval
FROM spanned
