-- uses: market
SELECT period, year(period)::INTEGER AS sale_year, month(period)::INTEGER AS sale_month,
    round_even(median(sale_price) * 100, 0) / 100 AS median_sale_price,
    round_even(median(price_per_sqft) * 100, 0) / 100 AS median_price_per_sqft,
    count(*) AS transaction_volume, round_even(fsum(sale_price) * 100, 0) / 100 AS total_value
FROM market WHERE period IS NOT NULL GROUP BY period
