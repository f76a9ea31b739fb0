-- uses: etl_sales
SELECT borough, borough_name, neighborhood, building_class_category, tax_class_at_present, address,
    zip_code, residential_units, commercial_units, total_units, gross_square_feet, land_square_feet,
    year_built, building_age, sale_price, price_per_sqft, price_category, sale_date, sale_year,
    sale_month, sale_season
FROM etl_sales
