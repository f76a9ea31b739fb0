-- uses: etl_sales
WITH figures AS (
    SELECT borough_name, neighborhood,
        round_even(median(sale_price) * 100, 0) / 100 AS median_sale_price,
        round_even(median(price_per_sqft) * 100, 0) / 100 AS median_price_per_sqft,
        count(*) AS transaction_volume,
        round_even(median(gross_square_feet) * 100, 0) / 100 AS avg_gross_sqft,
        round_even(avg(building_age) * 100, 0) / 100 AS avg_building_age
    FROM etl_sales WHERE borough_name IS NOT NULL AND neighborhood IS NOT NULL
    GROUP BY borough_name, neighborhood HAVING count(*) >= 20
)
SELECT *,
    round_even(median_sale_price / (SELECT median(sale_price) FROM etl_sales) * 1000, 0) / 1000
        AS affordability_index,
    (row_number() OVER (ORDER BY median_price_per_sqft DESC, borough_name, neighborhood))::INTEGER
        AS sort_rank
FROM figures
