WITH places AS (
    SELECT *, regexp_replace(trim(lower(location), :white_space), '[ _]', '-', 'g') AS place
    FROM risk_scenarios
)
SELECT scenario_id,
    CASE
        WHEN place IN ('williamsburg', 'brooklyn', 'bushwick', 'bed-stuy', 'park-slope',
            'sunset-park', 'coney-island', 'red-hook', 'dumbo') THEN 'BROOKLYN'
        WHEN place IN ('queens', 'astoria', 'long-island-city', 'flushing', 'jackson-heights',
            'elmhurst', 'ridgewood', 'jamaica') THEN 'QUEENS'
        WHEN place IN ('bronx', 'fordham', 'mott-haven', 'highbridge') THEN 'BRONX'
        WHEN place IN ('staten-island', 'tottenville') THEN 'STATEN ISLAND'
        ELSE 'MANHATTAN'
    END AS borough,
    CASE time_range WHEN 'sun-still-doing-its-job' THEN 14 WHEN 'after-work-wander' THEN 18
        WHEN 'you-should-probably-be-home' THEN 2 ELSE 23 END::BIGINT AS hour
FROM places
