-- uses: etl_sales
SELECT label AS borough_name, count(*) AS n_sales, count(DISTINCT borough_name) AS n_boroughs,
    count(DISTINCT neighborhood) AS n_neighborhoods, min(sale_date) AS first_sale,
    max(sale_date) AS last_sale, median(sale_price) AS median_sale_price,
    median(price_per_sqft) AS median_price_per_sqft
FROM (SELECT *, unnest([borough_name, 'ALL']) AS label FROM etl_sales)
WHERE label IS NOT NULL GROUP BY label
UNION ALL
SELECT 'ALL', 0, 0, 0, NULL, NULL, NULL, NULL WHERE NOT EXISTS (FROM etl_sales)
