WITH newest AS (
    SELECT dataset, vintage FROM geo_responses WHERE dataset = 'crosswalk' GROUP BY ALL
    HAVING bool_and(try(json_type(body)) IS NOT DISTINCT FROM 'ARRAY')
    ORDER BY vintage DESC LIMIT 1
), records AS (
    SELECT unnest(json_extract(body, '$[*]')) AS r FROM geo_responses
    JOIN newest USING (dataset, vintage)
)
SELECT * FROM raw_crosswalk WHERE NOT EXISTS (SELECT * FROM newest)
UNION ALL
SELECT r->>'geoid', r->>'countyfips', r->>'borocode', r->>'boroname', r->>'boroct2020',
    r->>'ct2020', r->>'ctlabel', r->>'ntacode', r->>'ntatype', r->>'ntaname', r->>'ntaabbrev',
    r->>'cdtacode', r->>'cdtatype', r->>'cdtaname'
FROM records
