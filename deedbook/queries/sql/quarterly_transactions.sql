-- uses: market
SELECT concat_ws('-Q', sale_year, sale_quarter) AS period_label, sale_year, sale_quarter,
    count(*) AS total_transactions, fsum(sale_price) AS total_sales_value,
    avg(sale_price) AS avg_sale_price
FROM (
    SELECT year(sale_date)::INTEGER AS sale_year, quarter(sale_date)::INTEGER AS sale_quarter, *
    FROM market WHERE sale_date IS NOT NULL
)
GROUP BY GROUPING SETS ((sale_year, sale_quarter), (sale_year))
