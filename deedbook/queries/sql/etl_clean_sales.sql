-- uses: etl_clean
SELECT * FROM etl_clean
