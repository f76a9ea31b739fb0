-- uses: records
SELECT * EXCLUDE (line_no) FROM records
