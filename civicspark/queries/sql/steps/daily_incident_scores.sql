SELECT index_date, is_today, borough, latest_crime_day,
    count(*) AS crime_count_90d,
    count(*) FILTER (complaint_hour NOT BETWEEN 4 AND 19) AS late_night_crime_count_90d,
    round(28 * (count(*) / max(count(*)) OVER (PARTITION BY index_date)))::BIGINT
        AS crime_volume_score,
    round(10 * (late_night_crime_count_90d / crime_count_90d))::BIGINT AS late_night_score
FROM index_days
JOIN incident_fact ON complaint_date BETWEEN latest_crime_day - 89 AND latest_crime_day
GROUP BY index_date, is_today, borough, latest_crime_day
