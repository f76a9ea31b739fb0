-- uses: csv_lines, raw_columns
WITH files AS (
    SELECT file_id, headings, (SELECT list(column_name) FROM raw_columns) AS known,
        len(headings)::INTEGER AS n_columns,
        count(*) FILTER (status = 'complete') AS n_complete,
        count(*) FILTER (status = 'short') AS n_short,
        count(*) FILTER (status = 'surplus') AS n_surplus,
        count(*) FILTER (status = 'unclosed') AS n_unclosed,
        count(*) FILTER (status = 'empty') AS n_empty
    FROM csv_lines GROUP BY file_id, headings
)
SELECT * EXCLUDE (headings, known),
    list_sort([
        name FOR name IN known
        IF name NOT IN headings AND name NOT IN ('export_index', 'ease_ment', 'apartment_number')
    ]) AS missing_columns,
    list_sort(list_distinct([name FOR name IN headings IF name NOT IN known])) AS unknown_columns,
    len(missing_columns) + n_short + n_surplus + n_unclosed = 0 AS is_valid
FROM files
