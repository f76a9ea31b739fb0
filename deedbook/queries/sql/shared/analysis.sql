-- uses: typed, boroughs
WITH tidy AS (
    SELECT export_index, borough, texts[1] AS neighborhood, texts[2] AS building_class_category,
        texts[3] AS tax_class_at_present, block, lot, texts[4] AS building_class_at_present,
        texts[5] AS address, zip_code, residential_units, commercial_units, total_units,
        nullif(land_square_feet, 0) AS land_square_feet,
        nullif(gross_square_feet, 0) AS gross_square_feet, nullif(year_built, 0) AS year_built,
        tax_class_at_time_of_sale, texts[6] AS building_class_at_time_of_sale, sale_price, sale_date
    FROM (
        SELECT *, [
            nullif(regexp_extract(text, '(?s)^[\s\v\x85\pZ]*(.*?)[\s\v\x85\pZ]*$', 1), '')
            FOR text IN [
                neighborhood, building_class_category, tax_class_at_present,
                building_class_at_present, address, building_class_at_time_of_sale
            ]
        ] AS texts
        FROM typed
    )
), quartiles AS (
    SELECT quantile_cont(log10(sale_price), 0.25) AS q1,
        quantile_cont(log10(sale_price), 0.75) AS q3
    FROM tidy WHERE sale_price >= 100
)
SELECT tidy.*, borough_name,
    CASE WHEN gross_square_feet > 0 THEN sale_price / gross_square_feet END AS price_per_sqft,
    year(sale_date) - year_built AS building_age,
    CASE WHEN sale_price > 0 THEN log10(sale_price) END AS log10_sale_price,
    coalesce(sale_price >= 100, false) AS is_market_sale,
    is_market_sale AND log10_sale_price NOT BETWEEN (SELECT q1 - 1.5 * (q3 - q1) FROM quartiles)
        AND (SELECT q3 + 1.5 * (q3 - q1) FROM quartiles) AS is_outlier_price
FROM tidy LEFT JOIN boroughs USING (borough)
