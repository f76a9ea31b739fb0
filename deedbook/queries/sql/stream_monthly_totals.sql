-- uses: current_sales, boroughs
SELECT borough_name, date_trunc('month', sale_date)::DATE AS period, count(*) AS total_transactions,
    fsum(sale_price) AS total_sales_value, avg(sale_price) AS avg_sale_price
FROM current_sales JOIN boroughs USING (borough) WHERE sale_price >= 100 GROUP BY ALL
