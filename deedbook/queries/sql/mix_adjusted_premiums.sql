-- uses: market
SELECT borough_name, count(*) AS n_sales, median(price_per_sqft) AS median_price_per_sqft,
    median(price_per_sqft / class_median) AS adjusted_premium,
    median(price_per_sqft / city_median) AS raw_premium,
    raw_premium / adjusted_premium AS mix_effect
FROM (
    SELECT *, median(price_per_sqft) OVER (PARTITION BY building_class) AS class_median,
        median(price_per_sqft) OVER () AS city_median
    FROM market WHERE building_class IS NOT NULL AND price_per_sqft IS NOT NULL
)
WHERE borough_name IS NOT NULL GROUP BY borough_name
