-- uses: market
WITH figures AS (
    SELECT building_class,
        round_even(median(sale_price) * 100, 0) / 100 AS median_sale_price,
        round_even(median(price_per_sqft) * 100, 0) / 100 AS median_price_per_sqft,
        count(*) AS transaction_volume,
        round_even(median(gross_square_feet) * 100, 0) / 100 AS median_gross_sqft,
        round_even(median(building_age) * 100, 0) / 100 AS median_building_age
    FROM market WHERE building_class IS NOT NULL GROUP BY building_class HAVING count(*) >= 20
)
SELECT *,
    round_even(median_sale_price / (SELECT median(sale_price) FROM market) * 1000, 0) / 1000
        AS affordability_index,
    (row_number() OVER (ORDER BY transaction_volume DESC, building_class))::INTEGER AS sort_rank
FROM figures
