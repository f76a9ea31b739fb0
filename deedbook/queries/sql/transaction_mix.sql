-- uses: filtered
SELECT dimension, category, count(*) AS n_sales,
    count(*) / (SELECT count(*) FROM market) AS sales_share
FROM (
    SELECT property_type, coalesce(sale_season, 'Unknown') AS sale_season, price_category,
        CASE WHEN building_age IS NULL OR building_age < 0 THEN 'Unknown'
            WHEN building_age < 60 THEN 'under 60' WHEN building_age <= 100 THEN '60-100'
            ELSE 'over 100' END AS age_band
    FROM filtered
) UNPIVOT (category FOR dimension IN (COLUMNS(*)))
GROUP BY dimension, category
