-- uses: continuous
SELECT measure, round_even(min(value) * 100, 0) / 100 AS min_value,
    round_even(max(value) * 100, 0) / 100 AS max_value,
    round_even((max(value) - min(value)) * 100, 0) / 100 AS value_range,
    round_even(stddev_samp(value) * 100, 0) / 100 AS std_value,
    round_even((quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) * 100, 0) / 100 AS iqr,
    round_even(quantile_cont(value, 0.99) / greatest(quantile_cont(value, 0.01), 1) * 10, 0) / 10
        AS p99_to_p1
FROM continuous GROUP BY measure
