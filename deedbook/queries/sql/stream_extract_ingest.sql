-- uses: raw_sales=records, typed
SELECT * EXCLUDE (line_no, export_index, ease_ment, apartment_number) FROM typed
