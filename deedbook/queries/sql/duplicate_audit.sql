-- uses: parsed
WITH sets AS (
    SELECT 'all_columns' AS basis, n FROM (SELECT *, count(*) AS n FROM raw_sales GROUP BY ALL)
    UNION ALL SELECT 'kept_columns', n FROM (
        SELECT * EXCLUDE (export_index, ease_ment, apartment_number), count(*) AS n
        FROM raw_sales GROUP BY ALL
    )
    UNION ALL SELECT 'parsed_columns', n FROM (SELECT *, count(*) AS n FROM parsed GROUP BY ALL)
), bases(basis, n_columns) AS (
    VALUES ('all_columns', 22), ('kept_columns', 19), ('parsed_columns', 19)
)
SELECT basis, n_columns, coalesce(sum(n), 0)::BIGINT AS n_rows, n_rows - count(n) AS n_duplicates,
    count(*) FILTER (n > 1) AS n_repeated_sets
FROM bases LEFT JOIN sets USING (basis) GROUP BY basis, n_columns
