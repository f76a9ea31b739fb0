-- uses: neighborhood_table
SELECT *,
    round_even(median_sale_price / (SELECT median(sale_price) FROM market) * 1000, 0) / 1000
        AS affordability_index,
    (row_number() OVER (
        ORDER BY median_price_per_sqft DESC NULLS LAST, borough_name, neighborhood
    ))::INTEGER AS sort_rank
FROM neighborhood_table
