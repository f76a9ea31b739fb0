-- uses: market, boroughs
SELECT borough_name, display_order, nullif(count(sale_price), 0) AS n_sales,
    median(sale_price) AS median_sale_price, median(price_per_sqft) AS median_price_per_sqft
FROM boroughs LEFT JOIN market USING (borough_name) GROUP BY borough_name, display_order
