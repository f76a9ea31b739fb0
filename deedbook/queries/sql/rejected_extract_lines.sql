-- uses: csv_lines
SELECT file_id, place AS line_no, status AS reason, line_text
FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place FROM csv_lines)
WHERE status IN ('unclosed', 'surplus')
