-- uses: raw_sales=records, etl_sales
SELECT * FROM etl_sales
