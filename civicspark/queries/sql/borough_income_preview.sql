SELECT borough,
    round(weighted_avg(coalesce(approx_median_household_income, 0), total_population))::BIGINT
        AS median_income,
    round(weighted_avg(coalesce(approx_median_gross_rent, 0), total_population))::BIGINT
        AS median_rent
FROM neighborhood_demographics WHERE borough <> '' AND total_population > 0 GROUP BY borough
