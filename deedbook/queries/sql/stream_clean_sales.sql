-- uses: raw_sales=feed, classed
SELECT DISTINCT * FROM classed
WHERE sale_price >= 10000 AND land_square_feet IS NOT NULL AND gross_square_feet > 0
