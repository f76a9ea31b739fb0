-- uses: analysis
SELECT row_number() OVER (
        ORDER BY sale_date NULLS LAST, borough_name NULLS FIRST, neighborhood NULLS FIRST,
            building_class_category NULLS FIRST, tax_class_at_present NULLS FIRST,
            address NULLS FIRST, zip_code NULLS FIRST, residential_units NULLS FIRST,
            commercial_units NULLS FIRST, total_units NULLS FIRST, land_square_feet NULLS FIRST,
            gross_square_feet NULLS FIRST, year_built NULLS FIRST, sale_price NULLS FIRST
    ) AS sale_id,
    borough_name, neighborhood, building_class_category, tax_class_at_present, address, zip_code,
    residential_units, commercial_units, total_units, land_square_feet, gross_square_feet,
    year_built, sale_price, sale_date::TIMESTAMP AS sale_date
FROM analysis
