-- uses: market
SELECT quantile_cont(log_price, 0.25) AS q1, quantile_cont(log_price, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS log_lower, q3 + 1.5 * (q3 - q1) AS log_upper
FROM market
