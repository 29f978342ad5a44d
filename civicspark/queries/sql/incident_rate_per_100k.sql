WITH rates AS (
    SELECT borough_demographics.*, crime_count,
        crime_count / nullif(total_population, 0) * 100000 AS crime_rate_per_100k
    FROM borough_demographics
    JOIN (SELECT borough, count(*) AS crime_count FROM recent_incidents GROUP BY ALL)
        USING (borough)
), indexed AS (
    SELECT borough,
        greatest(100 * crime_rate_per_100k / greatest(max(crime_rate_per_100k) OVER (), 1), 8)
            AS rate_index,
        greatest(100 * poverty_rate / greatest(max(poverty_rate) OVER (), 0.01), 8) AS poverty_index
    FROM rates WHERE borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
)
SELECT * FROM rates LEFT JOIN indexed USING (borough)
