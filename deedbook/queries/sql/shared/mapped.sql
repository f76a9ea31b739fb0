-- uses: market
SELECT borough_name, neighborhood, count(*) AS n_sales, median(sale_price) AS med_price,
    median(price_per_sqft) AS med_psqft
FROM market WHERE gross_square_feet > 0 AND borough_name IS NOT NULL AND neighborhood IS NOT NULL
GROUP BY borough_name, neighborhood HAVING n_sales >= 50 AND med_psqft BETWEEN 50 AND 3000
