-- uses: raw_cells, raw_columns
WITH counts AS (
    SELECT column_name, value, count(*) AS n FROM raw_cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(value) AS n_unique,
    first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
FROM raw_columns LEFT JOIN counts USING (column_name)
WHERE data_type = 'string' GROUP BY column_name
