-- uses: records, raw_columns
WITH cells AS (
    SELECT * FROM (
        SELECT file_id, line_no, COLUMNS(* EXCLUDE (file_id, line_no))::VARCHAR FROM records
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_id, line_no))))
)
SELECT column_name, column_position, data_type, count(line_no) AS n_rows,
    count(line_no) - count(value) AS n_null, count(DISTINCT value) AS n_unique,
    coalesce((list(value ORDER BY file_id, line_no) FILTER (value IS NOT NULL))[:2], []) AS samples
FROM raw_columns LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_position, data_type
