-- uses: class_ranks
WITH common AS (
    SELECT * FROM market JOIN class_ranks USING (building_class) WHERE class_rank <= 3
)
SELECT borough_name,
    if(building_class[:2] IN ('01', '02', '03'), building_class[2] || '-Family',
        building_class[:15]) AS class_label,
    count(*) AS n_sales, median(price_per_sqft) AS median_price_per_sqft
FROM common
WHERE borough_name IS NOT NULL
    AND price_per_sqft BETWEEN 20 AND (SELECT quantile_cont(price_per_sqft, 0.99) FROM common)
GROUP BY borough_name, class_label
