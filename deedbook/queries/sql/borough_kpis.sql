-- uses: borough_table
SELECT * FROM borough_table
