-- uses: etl_sales
SELECT make_date(sale_year, sale_month, 1) AS period, sale_year, sale_month,
    round_even(median(sale_price) * 100, 0) / 100 AS median_sale_price,
    count(*) AS transaction_volume,
    round_even(fsum(sale_price) * 100, 0) / 100 AS total_sales_value
FROM etl_sales WHERE sale_date IS NOT NULL GROUP BY sale_year, sale_month
