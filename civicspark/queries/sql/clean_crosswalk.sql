SELECT * REPLACE (lpad(county_fips, 3, '0') AS county_fips, lpad(tract_2020, 6, '0') AS tract_2020)
FROM raw_crosswalk AS renamed (
    tract_geoid, county_fips, borough_code, borough, boroct2020, tract_2020, tract_label,
    nta_code, nta_type, nta_name, nta_abbrev, cdta_code, cdta_type, cdta_name
)
