-- uses: market
SELECT (SELECT count(*) FROM typed_sales) AS total_rows, count(*) AS market_rows,
    (SELECT count(*) FROM typed_sales) - count(*) AS transfer_rows,
    count(*) / (SELECT nullif(count(*), 0) FROM typed_sales) AS market_share,
    median(sale_price) AS median_sale_price, median(price_per_sqft) AS median_price_per_sqft,
    avg(sale_price) AS mean_sale_price, min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM market
