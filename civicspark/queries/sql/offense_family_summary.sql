WITH tried AS (
    SELECT complaint_date, law_category, offense_family AS actual, unnest(range(6)) AS place,
        unnest(['ROBBERY', 'THEFT', 'FORGERY', 'ASSAULT', 'DRUGS', 'OTHER']) AS family
    FROM map_points
)
SELECT complaint_date, family AS offense_family, count(*) FILTER (actual = family) AS crime_count,
    row_number() OVER (PARTITION BY complaint_date ORDER BY crime_count DESC, place) = 1 AS is_top,
    count(*) FILTER (law_category = 'FELONY') AS day_felony_count
FROM tried GROUP BY complaint_date, place, family
