-- uses: raw_sales=records, iqr_sales
SELECT * FROM iqr_sales
