-- uses: area_bounds
WITH rules(trim_rule, lower_bound, upper_bound, other_lower, other_upper) AS (
    SELECT 'percentile', p1, p99, low_fence, high_fence FROM area_bounds
    UNION ALL SELECT 'iqr', low_fence, high_fence, p1, p99 FROM area_bounds
)
SELECT trim_rule, lower_bound, upper_bound,
    (SELECT count(*) FROM usable WHERE gross_square_feet < lower_bound) AS n_below,
    (SELECT count(*) FROM usable WHERE gross_square_feet > upper_bound) AS n_above,
    (SELECT count(*) FROM usable WHERE gross_square_feet BETWEEN lower_bound AND upper_bound)
        AS n_kept,
    (SELECT count(*) FROM usable WHERE gross_square_feet BETWEEN lower_bound AND upper_bound
        AND gross_square_feet NOT BETWEEN other_lower AND other_upper) AS n_kept_only
FROM rules
