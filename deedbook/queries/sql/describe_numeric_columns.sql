-- uses: raw_cells, raw_columns
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM raw_columns
LEFT JOIN (SELECT column_name, try_cast(value AS DOUBLE) AS x FROM raw_cells) USING (column_name)
WHERE data_type <> 'string' GROUP BY column_name
