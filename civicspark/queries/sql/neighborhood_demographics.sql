WITH sums AS (
    SELECT nta_code, min(nta_name) AS nta_name, min(borough) AS borough, max(acs_year) AS acs_year,
        count(DISTINCT tract_geoid) AS tract_count,
        sum(COLUMNS('total_population|poverty_count|_alone|hispanic|_units|education_pop')),
        sum(bachelors_degree + masters_degree + professional_degree + doctorate_degree)
            AS bachelors_or_higher_count,
        sum(COLUMNS('^(median_household_income|per_capita_income|median_gross_rent)$')
            * total_population)
            FILTER (total_population <> 0) / nullif(sum(total_population), 0) AS "approx_\1"
    FROM clean_census JOIN clean_crosswalk USING (tract_geoid)
    GROUP BY nta_code
)
SELECT *,
    poverty_count / nullif(total_population, 0) AS poverty_rate,
    COLUMNS('^(.*_alone|hispanic_or_latino)$') / nullif(total_population, 0) AS "\1_share",
    renter_occupied_units / nullif(owner_occupied_units + renter_occupied_units, 0) AS renter_share,
    bachelors_or_higher_count / nullif(education_pop_25_plus, 0) AS bachelors_or_higher_share
FROM sums
