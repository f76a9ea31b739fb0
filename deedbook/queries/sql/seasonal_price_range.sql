-- uses: market
SELECT first(month ORDER BY price, month) AS low_month,
    first(month ORDER BY price DESC, month) AS high_month, min(price) AS low_median,
    max(price) AS high_median, (max(price) / min(price) - 1) * 100 AS range_pct
FROM (
    SELECT month(sale_date)::INTEGER AS month, median(sale_price) AS price
    FROM market WHERE sale_date IS NOT NULL GROUP BY ALL
)
