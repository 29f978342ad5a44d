WITH matrices AS (
    SELECT vintage, county_fips, try(json(body)::VARCHAR[][]) AS matrix
    FROM geo_responses WHERE dataset = 'census'
), newest AS (
    SELECT vintage FROM matrices GROUP BY vintage
    HAVING bool_and(coalesce(
        list_has_all(matrix[1], ['NAME', 'tract']) AND list_unique([len(r) FOR r IN matrix]) = 1,
        false
    ))
    ORDER BY vintage DESC LIMIT 1
), tracts AS (
    SELECT vintage, county_fips, map(matrix[1], unnest(matrix[2:])) AS cell
    FROM matrices JOIN newest USING (vintage)
)
SELECT * FROM raw_census WHERE NOT EXISTS (SELECT * FROM newest)
UNION ALL
SELECT vintage, '36', county_fips,
    MAP {'005': 'Bronx', '047': 'Brooklyn', '061': 'Manhattan', '081': 'Queens',
        '085': 'Staten Island'}[county_fips],
    cell['tract'], '36' || county_fips || cell['tract'], cell['NAME'],
    try_cast(cell['B01003_001E'] AS DOUBLE), try_cast(cell['B19013_001E'] AS DOUBLE),
    try_cast(cell['B19013_001M'] AS DOUBLE), try_cast(cell['B19301_001E'] AS DOUBLE),
    try_cast(cell['B25064_001E'] AS DOUBLE), try_cast(cell['B17001_002E'] AS DOUBLE),
    try_cast(cell['B02001_002E'] AS DOUBLE), try_cast(cell['B02001_003E'] AS DOUBLE),
    try_cast(cell['B02001_005E'] AS DOUBLE), try_cast(cell['B03003_003E'] AS DOUBLE),
    try_cast(cell['B25003_002E'] AS DOUBLE), try_cast(cell['B25003_003E'] AS DOUBLE),
    try_cast(cell['B15003_001E'] AS DOUBLE), try_cast(cell['B15003_022E'] AS DOUBLE),
    try_cast(cell['B15003_023E'] AS DOUBLE), try_cast(cell['B15003_024E'] AS DOUBLE),
    try_cast(cell['B15003_025E'] AS DOUBLE)
FROM tracts
