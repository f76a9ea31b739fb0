-- uses: class_ranks
WITH sales AS (
    SELECT borough_name, building_class[:22] AS bcc_short, sale_price
    FROM market JOIN class_ranks USING (building_class)
    WHERE class_rank <= 5 AND borough_name IS NOT NULL
), cells AS (
    SELECT unnest((SELECT list(DISTINCT borough_name) FROM sales)) AS borough_name, bcc_short
    FROM (SELECT DISTINCT bcc_short FROM sales)
)
SELECT borough_name, bcc_short, count(sale_price) AS n_sales
FROM cells LEFT JOIN sales USING (borough_name, bcc_short) GROUP BY ALL
