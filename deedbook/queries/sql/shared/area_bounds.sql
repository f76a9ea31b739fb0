-- uses: usable
SELECT quantile_cont(gross_square_feet, 0.01) AS p1, quantile_cont(gross_square_feet, 0.99) AS p99,
    quantile_cont(gross_square_feet, 0.25) AS q1, quantile_cont(gross_square_feet, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM usable
