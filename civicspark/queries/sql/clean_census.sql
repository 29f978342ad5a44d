SELECT * REPLACE (
    lpad(county_fips, 3, '0') AS county_fips,
    lpad(tract, 6, '0') AS tract,
    if(median_household_income < 0, NULL, median_household_income) AS median_household_income,
    if(median_household_income_moe < 0, NULL, median_household_income_moe)
        AS median_household_income_moe,
    if(per_capita_income < 0, NULL, per_capita_income) AS per_capita_income,
    if(median_gross_rent < 0, NULL, median_gross_rent) AS median_gross_rent
) RENAME (geoid AS tract_geoid)
FROM raw_census
