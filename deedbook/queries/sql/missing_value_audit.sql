-- uses: raw_cells, raw_columns
SELECT column_name, count(raw_cells.column_name) AS n_rows, n_rows - count(value) AS n_null,
    count(*) FILTER (regexp_full_match(value, '[\s\v\x85\pZ]*')) AS n_blank,
    count(*) FILTER (regexp_full_match(value, '[\s\v\x85\pZ]*-[\s\v\x85\pZ]*')) AS n_dash,
    (n_null + n_blank + n_dash) / nullif(n_rows, 0) AS missing_share
FROM raw_columns LEFT JOIN raw_cells USING (column_name) GROUP BY column_name
