-- uses: filtered
SELECT view_id, count(sale_price) AS total_transactions,
    coalesce(fsum(sale_price), 0) AS total_sales_value, avg(sale_price) AS avg_sale_price
FROM dashboard_views LEFT JOIN filtered
    ON (coalesce(len(borough_names), 0) = 0 OR list_contains(borough_names, borough_name))
    AND (coalesce(len(type_groups), 0) = 0 OR list_contains(type_groups, property_type))
    AND (coalesce(len(seasons), 0) = 0 OR list_contains(seasons, sale_season))
    AND (coalesce(len(price_categories), 0) = 0 OR list_contains(price_categories, price_category))
    AND (coalesce(len(quarters), 0) = 0 OR list_contains(quarters, sale_quarter))
GROUP BY view_id
