-- uses: market
WITH figures AS (
    SELECT borough_name,
        round_even(median(sale_price) * 100, 0) / 100 AS median_sale_price,
        round_even(median(price_per_sqft) * 100, 0) / 100 AS median_price_per_sqft,
        count(*) AS transaction_volume,
        round_even((quantile_cont(sale_price, 0.75) - quantile_cont(sale_price, 0.25)) * 100, 0)
            / 100 AS price_iqr,
        round_even(median(gross_square_feet) * 100, 0) / 100 AS median_gross_sqft,
        round_even(median(building_age) * 100, 0) / 100 AS median_building_age,
        round_even(fsum(sale_price) * 100, 0) / 100 AS total_sales_value
    FROM market WHERE borough_name IS NOT NULL GROUP BY borough_name
)
SELECT *,
    round_even(median_sale_price / (SELECT median(sale_price) FROM market) * 1000, 0) / 1000
        AS affordability_index,
    round_even(median_price_per_sqft / (SELECT median(price_per_sqft) FROM market) * 1000, 0) / 1000
        AS affordability_ppsqft_idx,
    (row_number() OVER (ORDER BY median_sale_price DESC, borough_name))::INTEGER AS sort_rank
FROM figures
