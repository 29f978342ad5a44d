WITH totals AS (
    SELECT complaint_date AS day, count(*) AS day_count FROM recent_incidents GROUP BY ALL
), best AS (
    SELECT complaint_date AS day, offense_description, count(*) AS offense_count,
        row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, offense_description) AS place
    FROM recent_incidents WHERE offense_description IS NOT NULL
    GROUP BY day, offense_description QUALIFY place <= 5
)
SELECT day, coalesce(place, 0) AS offense_rank, day_count, offense_description, offense_count
FROM totals LEFT JOIN best USING (day)
