SELECT * REPLACE (sale_date::DATE AS sale_date),
    CASE WHEN gross_square_feet > 0 THEN sale_price / gross_square_feet END AS price_per_sqft,
    year(sale_date) - nullif(year_built, 0) AS building_age,
    log10(sale_price) AS log_price,
    date_trunc('month', sale_date)::DATE AS period,
    regexp_extract(building_class_category, '(?s)^[\s\v\x85\pZ]*(.*?)[\s\v\x85\pZ]*$', 1)
        AS building_class
FROM typed_sales WHERE sale_price >= 100
