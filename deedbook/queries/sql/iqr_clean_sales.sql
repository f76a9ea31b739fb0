-- uses: iqr_sales
SELECT * FROM iqr_sales
