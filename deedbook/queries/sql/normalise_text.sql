-- DuckDB's upper() maps letter to letter, so the sharp s is spelled out first.
SELECT export_index, borough, block, lot,
    nullif(upper(replace(trim(regexp_replace(
        COLUMNS(* EXCLUDE (export_index, borough, block, lot)), '[\s\v\x85\pZ]+', ' ', 'g'
    )), chr(223), 'ss')), '')
FROM (
    SELECT export_index, borough, block, lot, neighborhood, building_class_category,
        building_class_at_present, building_class_at_time_of_sale, address
    FROM raw_sales
)
