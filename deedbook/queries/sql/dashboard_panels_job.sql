-- uses: filtered
WITH seen AS (
    SELECT view_id, filtered.*, count(*) OVER (PARTITION BY view_id) AS view_sales
    FROM dashboard_views JOIN filtered
        ON (coalesce(len(borough_names), 0) = 0 OR list_contains(borough_names, borough_name))
        AND (coalesce(len(type_groups), 0) = 0 OR list_contains(type_groups, property_type))
        AND (coalesce(len(seasons), 0) = 0 OR list_contains(seasons, sale_season))
        AND (coalesce(len(price_categories), 0) = 0
            OR list_contains(price_categories, price_category))
        AND (coalesce(len(quarters), 0) = 0 OR list_contains(quarters, sale_quarter))
), placed AS (
    SELECT *, unnest(['ALL', if(panel IN ('overall', 'sale_month'), borough, NULL)]) AS label
    FROM (
        SELECT view_id, view_sales, borough_name AS borough, sale_price, price_per_sqft,
            'ALL' AS overall, coalesce(strftime(sale_date, '%Y-%m'), 'Unknown') AS sale_month,
            coalesce(year(sale_date) || '-Q' || quarter(sale_date), 'Unknown') AS sale_quarter,
            property_type, coalesce(sale_season, 'Unknown') AS sale_season, price_category,
            CASE WHEN building_age IS NULL OR building_age < 0 THEN 'Unknown'
                WHEN building_age < 60 THEN 'under 60' WHEN building_age <= 100 THEN '60-100'
                ELSE 'over 100' END AS age_band
        FROM seen
    ) UNPIVOT (category FOR panel IN (
        overall, sale_month, sale_quarter, property_type, sale_season, price_category, age_band
    ))
)
SELECT view_id, panel, label AS borough_name, category, count(*) AS total_transactions,
    fsum(sale_price) AS total_sales_value, avg(sale_price) AS avg_sale_price,
    avg(price_per_sqft) AS avg_price_per_sqft, count(*) / max(view_sales) AS sales_share
FROM placed WHERE label IS NOT NULL GROUP BY view_id, panel, label, category
