-- uses: csv_lines
WITH cells AS (
    SELECT file_id, line_no, headings, [
        CASE WHEN field
            NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN field END
        FOR field IN fields
    ] AS texts, [
        try_cast(regexp_extract(field, '^[\s\v\x85\pZ]*([+-]?\d+)[\s\v\x85\pZ]*$', 1) AS BIGINT)
        FOR field IN fields
    ] AS longs, [try_cast(number AS INTEGER) FOR number IN longs] AS ints
    FROM csv_lines WHERE status IN ('complete', 'short')
)
SELECT file_id, line_no,
    longs[list_position(headings, 'export_index')] AS export_index,
    ints[list_position(headings, 'borough')] AS borough,
    texts[list_position(headings, 'neighborhood')] AS neighborhood,
    texts[list_position(headings, 'building_class_category')] AS building_class_category,
    texts[list_position(headings, 'tax_class_at_present')] AS tax_class_at_present,
    longs[list_position(headings, 'block')] AS block,
    ints[list_position(headings, 'lot')] AS lot,
    texts[list_position(headings, 'ease_ment')] AS ease_ment,
    texts[list_position(headings, 'building_class_at_present')] AS building_class_at_present,
    texts[list_position(headings, 'address')] AS address,
    texts[list_position(headings, 'apartment_number')] AS apartment_number,
    ints[list_position(headings, 'zip_code')] AS zip_code,
    ints[list_position(headings, 'residential_units')] AS residential_units,
    ints[list_position(headings, 'commercial_units')] AS commercial_units,
    ints[list_position(headings, 'total_units')] AS total_units,
    texts[list_position(headings, 'land_square_feet')] AS land_square_feet,
    texts[list_position(headings, 'gross_square_feet')] AS gross_square_feet,
    ints[list_position(headings, 'year_built')] AS year_built,
    ints[list_position(headings, 'tax_class_at_time_of_sale')] AS tax_class_at_time_of_sale,
    texts[list_position(headings, 'building_class_at_time_of_sale')]
        AS building_class_at_time_of_sale,
    texts[list_position(headings, 'sale_price')] AS sale_price,
    texts[list_position(headings, 'sale_date')] AS sale_date
FROM cells
