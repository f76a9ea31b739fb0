-- uses: price_fences
SELECT *, n_below + n_above AS n_outliers, (n_below + n_above) / nullif(n_sales, 0) AS outlier_share
FROM (
    SELECT log_lower, log_upper, pow(10, log_lower) AS price_lower,
        pow(10, log_upper) AS price_upper, (SELECT count(*) FROM market) AS n_sales,
        (SELECT count(*) FROM market WHERE log_price < log_lower) AS n_below,
        (SELECT count(*) FROM market WHERE log_price > log_upper) AS n_above
    FROM price_fences
)
