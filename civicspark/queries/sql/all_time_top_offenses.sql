SELECT row_number() OVER (ORDER BY count(*) DESC, offense_description NULLS FIRST) AS rank,
    offense_description, count(*) AS crime_count
FROM incident_fact GROUP BY offense_description QUALIFY rank <= 25
