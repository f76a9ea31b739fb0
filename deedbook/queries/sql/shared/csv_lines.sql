WITH split AS (
    SELECT *, [
        CASE WHEN field LIKE '"%",' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
        FOR field IN regexp_extract_all(line_text || ',', '"(?:[^"]|"")*",|[^,]*,')
    ] AS fields
    FROM extract_lines
), first_lines AS (
    SELECT file_id, min(line_no) AS header_no, [
        regexp_extract(field, '(?s)^[\s\v\x85\pZ]*(.*?)[\s\v\x85\pZ]*$', 1)
        FOR field IN arg_min(fields, line_no)
    ] AS titles
    FROM split GROUP BY file_id
), headers AS (
    SELECT file_id, header_no, [
        CASE WHEN name IN ('', 'unnamed:_0') THEN 'export_index' ELSE name END
        FOR name IN [translate(lower(title), ' -', '__') FOR title IN titles]
    ] AS headings
    FROM first_lines
)
SELECT *, CASE
    WHEN line_no = header_no THEN 'header'
    WHEN line_text = '' THEN 'empty'
    WHEN len(string_split(line_text, '"')) % 2 = 0 THEN 'unclosed'
    WHEN len(fields) > len(headings) THEN 'surplus'
    WHEN len(fields) < len(headings) THEN 'short'
    ELSE 'complete'
END AS status
FROM split JOIN headers USING (file_id)
