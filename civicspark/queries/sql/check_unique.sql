WITH listed (table_name, column_name, copies) AS (
    SELECT 'request_fact', 'unique_key', histogram(unique_key) FROM request_fact
    UNION ALL SELECT 'street_signals', 'unique_key', histogram(unique_key) FROM street_signals
    UNION ALL SELECT 'incident_fact', 'complaint_id', histogram(complaint_id) FROM incident_fact
    UNION ALL SELECT 'area_index', 'borough', histogram(borough) FROM area_index
    UNION ALL SELECT 'clean_census', 'tract_geoid', histogram(tract_geoid) FROM clean_census
    UNION ALL SELECT 'clean_crosswalk', 'tract_geoid', histogram(tract_geoid) FROM clean_crosswalk
    UNION ALL SELECT 'neighborhood_demographics', 'nta_code', histogram(nta_code)
    FROM neighborhood_demographics
), repeated AS (
    SELECT *, coalesce([n FOR n IN map_values(copies) IF n > 1], []) AS repeats FROM listed
)
SELECT table_name, column_name, coalesce(list_sum(map_values(copies)), 0)::BIGINT AS checked_rows,
    len(repeats) AS duplicate_keys, coalesce(list_sum(repeats), 0)::BIGINT AS duplicate_rows,
    duplicate_keys = 0 AS passed
FROM repeated
