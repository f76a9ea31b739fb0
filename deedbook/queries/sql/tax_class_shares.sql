-- uses: market
WITH sales AS (
    SELECT borough_name, tax_class_at_present AS tax_class, sale_price FROM market
    WHERE borough_name IS NOT NULL AND tax_class_at_present IS NOT NULL
), cells AS (
    SELECT unnest((SELECT list(DISTINCT borough_name) FROM sales)) AS borough_name, tax_class
    FROM (SELECT DISTINCT tax_class FROM sales)
)
SELECT borough_name, tax_class, count(sale_price) AS n_sales,
    n_sales / sum(n_sales) OVER (PARTITION BY borough_name) AS borough_share
FROM cells LEFT JOIN sales USING (borough_name, tax_class) GROUP BY borough_name, tax_class
