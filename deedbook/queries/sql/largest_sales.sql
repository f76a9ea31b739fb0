-- uses: market
SELECT (row_number() OVER (ORDER BY sale_price DESC, sale_date DESC NULLS LAST, sale_id))::INTEGER
        AS sort_rank,
    sale_id, borough_name, neighborhood, building_class_category, address, gross_square_feet,
    sale_price, sale_date
FROM market QUALIFY sort_rank <= 5
