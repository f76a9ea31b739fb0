-- uses: typed
SELECT borough, neighborhood, building_class_category, tax_class_at_present, block, lot,
    building_class_at_present, address, zip_code, residential_units, commercial_units, total_units,
    land_square_feet, gross_square_feet, year_built, tax_class_at_time_of_sale,
    building_class_at_time_of_sale, sale_price, sale_date
FROM typed
