-- uses: area_bounds
SELECT *, year(sale_date) - year_built AS building_age,
    sale_price / gross_square_feet AS price_per_sqft,
    year(sale_date)::INTEGER AS sale_year, month(sale_date)::INTEGER AS sale_month
FROM usable
WHERE gross_square_feet
    BETWEEN (SELECT low_fence FROM area_bounds) AND (SELECT high_fence FROM area_bounds)
