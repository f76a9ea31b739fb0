-- uses: market
SELECT place AS borough_name, month AS sale_month, count(*) AS total_transactions,
    fsum(sale_price) AS total_sales_value, avg(sale_price) AS avg_sale_price,
    avg(price_per_sqft) AS avg_price_per_sqft
FROM market, unnest([borough_name, 'ALL']) AS b(place),
    unnest([strftime(sale_date, '%Y-%m'), 'ALL']) AS m(month)
WHERE place IS NOT NULL AND month IS NOT NULL GROUP BY place, month
