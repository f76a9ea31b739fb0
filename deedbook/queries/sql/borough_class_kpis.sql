-- uses: class_ranks
SELECT borough_name, building_class[:25] AS bcc_short,
    round_even(median(sale_price) * 100, 0) / 100 AS median_sale_price,
    round_even(median(price_per_sqft) * 100, 0) / 100 AS median_price_per_sqft,
    count(*) AS transaction_volume
FROM market JOIN class_ranks USING (building_class)
WHERE class_rank <= 4 AND borough_name IS NOT NULL GROUP BY borough_name, bcc_short
