-- uses: padded_market
SELECT measure, value FROM padded_market
UNPIVOT INCLUDE NULLS (value FOR measure IN (
    sale_price, gross_square_feet, land_square_feet, building_age, price_per_sqft
))
