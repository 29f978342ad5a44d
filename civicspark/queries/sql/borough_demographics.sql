WITH sums AS (
    SELECT upper(borough) AS name,
        sum(total_population) AS people,
        sum(poverty_count) AS poor,
        sum(renter_occupied_units) AS rented,
        sum(renter_occupied_units + owner_occupied_units) AS homes,
        sum(bachelors_or_higher_count) AS graduates,
        sum(education_pop_25_plus) AS adults,
        sum(approx_median_household_income * total_population) AS income,
        sum(approx_median_gross_rent * renter_occupied_units) AS rent
    FROM neighborhood_demographics WHERE borough IS NOT NULL GROUP BY ALL
)
SELECT name AS borough,
    people AS total_population,
    poor / nullif(people, 0) AS poverty_rate,
    rented / nullif(homes, 0) AS renter_share,
    graduates / nullif(adults, 0) AS bachelors_or_higher_share,
    income / nullif(people, 0) AS approx_median_household_income,
    rent / nullif(rented, 0) AS approx_median_gross_rent
FROM sums
