-- uses: raw_sales=records, typed_sales=analysis, borough_table
SELECT * FROM borough_table
