-- uses: mapped, neighborhood_table
WITH published AS (
    SELECT borough_name, neighborhood, transaction_volume, median_sale_price, median_price_per_sqft
    FROM neighborhood_table WHERE median_price_per_sqft IS NOT NULL
), candidates AS (
    SELECT 'priciest' AS list_name, 5 AS places, -med_price AS score, * FROM mapped
    UNION ALL SELECT 'best_value_map', 5, med_psqft, * FROM mapped WHERE n_sales >= 200
    UNION ALL SELECT 'top_unit_price', 10, -median_price_per_sqft, * FROM published
    UNION ALL SELECT 'best_value', 10, median_price_per_sqft, * FROM published
    WHERE transaction_volume >= 100
)
SELECT list_name,
    (row_number() OVER (PARTITION BY list_name ORDER BY score, borough_name, neighborhood))::INTEGER
        AS list_rank,
    borough_name, neighborhood, med_price AS median_sale_price, med_psqft AS median_price_per_sqft,
    n_sales
FROM candidates QUALIFY list_rank <= places
