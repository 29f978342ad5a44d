SELECT *,
    CASE
        WHEN regexp_matches(offense_description, 'ROBBERY') THEN 'ROBBERY'
        WHEN regexp_matches(offense_description, 'FORGERY|FRAUD') THEN 'FORGERY'
        WHEN regexp_matches(offense_description, 'LARCENY|THEFT|BURGLARY|STOLEN') THEN 'THEFT'
        WHEN regexp_matches(offense_description, 'ASSAULT') THEN 'ASSAULT'
        WHEN regexp_matches(offense_description, 'DRUG|CONTROLLED SUBSTANCE') THEN 'DRUGS'
        ELSE 'OTHER'
    END AS offense_family
FROM incident_fact
WHERE borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
    AND law_category IN ('FELONY', 'MISDEMEANOR', 'VIOLATION')
