-- uses: market, seasons, price_bands
SELECT market.*, coalesce(property_type, 'Other') AS property_type, sale_season, price_category,
    quarter(sale_date) AS sale_quarter
FROM market
LEFT JOIN property_types ON class_code = building_class[:2]
LEFT JOIN seasons ON sale_month = month(sale_date)
JOIN price_bands ON sale_price > above AND sale_price <= up_to
