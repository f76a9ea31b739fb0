-- uses: market
WITH sales AS (
    SELECT borough_name, (ceil(building_age / 20) * 20)::INTEGER AS bin_hi,
        log10(gross_square_feet) AS x, log_price AS y
    FROM market
    WHERE gross_square_feet > 100 AND borough_name IS NOT NULL
        AND building_age > 0 AND building_age <= 160
), centred AS (
    SELECT *, if(min(x) OVER cell = max(x) OVER cell, 0, x - avg(x) OVER cell) AS dx,
        y - avg(y) OVER cell AS dy
    FROM sales WINDOW cell AS (PARTITION BY borough_name, bin_hi)
), sloped AS (
    SELECT *, coalesce(sum(dx * dy) OVER () / nullif(sum(dx * dx) OVER (), 0), 0) AS slope
    FROM centred
)
SELECT borough_name, bin_hi - 20 AS bin_lo, bin_hi, count(*) AS n_sales,
    avg(y - slope * x) AS cell_intercept, any_value(slope) AS size_slope,
    (SELECT 1 - avg(pow(dy - slope * dx, 2)) / nullif(var_pop(y), 0) FROM sloped) AS r2
FROM sloped GROUP BY borough_name, bin_hi
