-- uses: unit_counts
SELECT *, (row_number() OVER (PARTITION BY measure ORDER BY unit_value))::INTEGER AS value_rank
FROM (
    SELECT measure, value AS unit_value, count(*) AS n_sales,
        (row_number() OVER (PARTITION BY measure ORDER BY count(*) DESC, value))::INTEGER
            AS frequency_rank
    FROM unit_counts WHERE value IS NOT NULL GROUP BY measure, value QUALIFY frequency_rank <= 10
)
