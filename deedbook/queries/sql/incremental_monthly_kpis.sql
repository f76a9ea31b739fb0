-- uses: current_sales
SELECT date_trunc('month', sale_date)::DATE AS period,
    round_even(median(sale_price) * 100, 0) / 100 AS median_sale_price,
    round_even(median(sale_price / gross_square_feet) FILTER (gross_square_feet > 0) * 100, 0) / 100
        AS median_price_per_sqft,
    count(*) AS transaction_volume, round_even(fsum(sale_price) * 100, 0) / 100 AS total_value
FROM current_sales WHERE sale_price >= 100 GROUP BY period
