-- uses: etl_sales, iqr_sales, analysis
WITH kept AS (
    SELECT 'etl' AS rule_set, borough, sale_price, price_per_sqft FROM etl_sales
    UNION ALL SELECT 'iqr', borough, sale_price, price_per_sqft FROM iqr_sales
    UNION ALL SELECT 'analytic', borough, sale_price, price_per_sqft FROM analysis
    WHERE is_market_sale
), cases AS (
    SELECT *, unnest(['etl', 'iqr', 'analytic']) AS rule_set,
        (SELECT count(*) FROM raw_sales WHERE raw_sales.borough = boroughs.borough) AS n_raw
    FROM boroughs
)
SELECT rule_set, borough_name, n_raw, count(sale_price) AS n_kept,
    n_kept / nullif(n_raw, 0) AS kept_share, median(sale_price) AS median_sale_price,
    median(price_per_sqft) AS median_price_per_sqft
FROM cases LEFT JOIN kept USING (rule_set, borough) GROUP BY rule_set, borough_name, n_raw
