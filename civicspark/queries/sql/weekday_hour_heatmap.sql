SELECT 1 + cell // 24 AS day_of_week, cell % 24 AS hour, count(complaint_date) AS crime_count,
    crime_count / greatest(max(crime_count) OVER (), 1) AS intensity
FROM range(168) AS week (cell)
LEFT JOIN recent_incidents ON cell = (complaint_day_of_week - 1) * 24 + complaint_hour
GROUP BY cell
