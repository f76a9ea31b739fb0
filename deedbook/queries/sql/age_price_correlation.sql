-- uses: market
WITH cohort AS (
    SELECT unnest([borough_name, 'ALL']) AS label, building_age AS age, log_price AS price,
        log10(gross_square_feet) AS area
    FROM market WHERE gross_square_feet > 100 AND building_age BETWEEN 0 AND 150
), adjusted AS (
    SELECT *, rank() OVER by_age + count(*) OVER by_age AS age_rank,
        rank() OVER by_price + count(*) OVER by_price AS price_rank,
        age - area * coalesce(nullif(regr_slope(age, area) OVER whole, 'NaN'), 0) AS age_left,
        price - area * coalesce(nullif(regr_slope(price, area) OVER whole, 'NaN'), 0) AS price_left
    FROM cohort WHERE label IS NOT NULL
    WINDOW whole AS (PARTITION BY label), by_age AS (whole ORDER BY age),
        by_price AS (whole ORDER BY price)
)
SELECT label AS borough_name, count(*) AS n_sales, nullif(corr(age, price), 'NaN') AS pearson_r,
    nullif(corr(age_rank, price_rank), 'NaN') AS spearman_rho,
    CASE WHEN count(*) >= 4 AND var_pop(age_left) > 1e-12 * var_pop(age)
        AND var_pop(price_left) > 1e-12 * var_pop(price) THEN corr(age_left, price_left)
    END AS partial_r
FROM adjusted GROUP BY label
