-- uses: continuous
WITH moments AS (
    SELECT measure,
        CASE WHEN count(value) >= 3 THEN if(min(value) = max(value), 0, skewness(value)) END AS g1,
        CASE WHEN count(value) >= 4 THEN if(min(value) = max(value), 0, kurtosis(value)) END AS g2,
        CASE WHEN count(value) >= 3 THEN if(min(logged) = max(logged), 0, skewness(logged)) END
            AS log_g1
    FROM (
        SELECT *, CASE WHEN value IS NOT NULL THEN log10(greatest(value, 0.000001)) END AS logged
        FROM continuous
    )
    GROUP BY measure
)
SELECT measure, round_even(g1 * 1000, 0) / 1000 AS skew,
    round_even(g2 * 1000, 0) / 1000 AS excess_kurtosis,
    round_even(log_g1 * 1000, 0) / 1000 AS log_skew,
    CASE WHEN g1 > 2 THEN 'extremely right-skewed' WHEN g1 > 1 THEN 'strongly right-skewed'
        WHEN g1 > 0.5 THEN 'moderately right-skewed' WHEN g1 < -1 THEN 'strongly left-skewed'
        WHEN g1 < -0.5 THEN 'moderately left-skewed' ELSE 'approximately symmetric'
    END AS shape_label
FROM moments
