-- uses: market
SELECT count(*) AS n_sales, nullif(corr(log10(gross_square_feet), log_price), 'NaN') AS pearson_log,
    nullif(corr(area_rank, price_rank), 'NaN') AS spearman_rho
FROM (
    SELECT *, rank() OVER by_area + count(*) OVER by_area AS area_rank,
        rank() OVER by_price + count(*) OVER by_price AS price_rank
    FROM market WHERE gross_square_feet > 100 AND sale_price > 10000
    WINDOW by_area AS (ORDER BY gross_square_feet), by_price AS (ORDER BY sale_price)
)
