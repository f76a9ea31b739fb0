-- uses: market, boroughs
SELECT sale_id, borough, borough_name, neighborhood, building_class,
    tax_class_at_present AS tax_class, zip_code, address, residential_units, commercial_units,
    total_units, gross_square_feet, land_square_feet, year_built, building_age, sale_price,
    price_per_sqft, sale_date, year(sale_date)::INTEGER AS sale_year,
    month(sale_date)::INTEGER AS sale_month
FROM market LEFT JOIN boroughs USING (borough_name)
