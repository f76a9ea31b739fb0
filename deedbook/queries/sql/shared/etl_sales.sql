-- uses: etl_clean, boroughs, seasons, price_bands
SELECT etl_clean.*, borough_name, year(sale_date)::INTEGER AS sale_year, sale_month,
    sale_price / gross_square_feet AS price_per_sqft,
    CASE WHEN sale_year < year_built THEN 0 ELSE sale_year - year_built END AS building_age,
    sale_season, price_category
FROM etl_clean
LEFT JOIN boroughs USING (borough)
LEFT JOIN seasons ON sale_month = month(sale_date)
JOIN price_bands ON sale_price > above AND sale_price <= up_to
