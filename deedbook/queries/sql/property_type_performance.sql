-- uses: filtered
SELECT label AS borough_name, property_type, count(*) AS total_transactions,
    fsum(sale_price) AS total_sales_value, avg(sale_price) AS avg_sale_price,
    total_sales_value / sum(total_sales_value) OVER (PARTITION BY label) AS value_share,
    (row_number() OVER (PARTITION BY label ORDER BY total_sales_value DESC, property_type))::INTEGER
        AS value_rank
FROM (SELECT *, unnest([borough_name, 'ALL']) AS label FROM filtered)
WHERE label IS NOT NULL GROUP BY label, property_type
