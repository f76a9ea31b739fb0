-- uses: continuous
SELECT measure, round_even(avg(value) * 100, 0) / 100 AS mean_value,
    round_even(median(value) * 100, 0) / 100 AS median_value,
    round_even(first(value ORDER BY n DESC, value) * 100, 0) / 100 AS mode_value,
    round_even(avg(value) / nullif(median(value), 0) * 100, 0) / 100 AS mean_to_median
FROM (SELECT *, count(value) OVER (PARTITION BY measure, value) AS n FROM continuous)
GROUP BY measure
