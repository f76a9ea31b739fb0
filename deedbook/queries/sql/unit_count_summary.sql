-- uses: unit_counts
SELECT measure, round_even(avg(value) * 100, 0) / 100 AS mean_value,
    median(value::DOUBLE) AS median_value,
    round_even(stddev_samp(value) * 100, 0) / 100 AS std_value,
    min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value
FROM unit_counts GROUP BY measure
