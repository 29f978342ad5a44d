SELECT
    row_number() OVER (ORDER BY borough NULLS FIRST, nta_name NULLS FIRST, nta_code NULLS FIRST)
        AS list_position,
    if(row_number() OVER by_income <= 25, row_number() OVER by_income, NULL) AS income_rank,
    nta_code, nta_name, borough, acs_year, tract_count, total_population,
    COLUMNS('^approx_|_rate$|_share$')
FROM neighborhood_demographics
WINDOW by_income AS (ORDER BY approx_median_household_income DESC NULLS LAST, nta_code NULLS FIRST)
QUALIFY list_position <= 500
