-- uses: market
SELECT borough_name, neighborhood,
    round_even(median(sale_price) * 100, 0) / 100 AS median_sale_price,
    round_even(median(price_per_sqft) * 100, 0) / 100 AS median_price_per_sqft,
    count(*) AS transaction_volume,
    round_even(median(gross_square_feet) * 100, 0) / 100 AS median_gross_sqft,
    round_even(median(building_age) * 100, 0) / 100 AS median_building_age,
    round_even((quantile_cont(sale_price, 0.75) - quantile_cont(sale_price, 0.25)) * 100, 0) / 100
        AS price_iqr
FROM market WHERE borough_name IS NOT NULL AND neighborhood IS NOT NULL
GROUP BY borough_name, neighborhood HAVING count(*) >= 20
