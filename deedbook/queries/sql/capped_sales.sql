-- uses: market
SELECT sale_id, sale_price, least(sale_price, p99) AS capped_price,
    sale_price > p99 AS is_price_capped,
    if(residential_units > 20, 20, residential_units) AS capped_units,
    if(building_age < 0, 0, building_age) AS floored_age
FROM (SELECT *, (SELECT quantile_cont(sale_price, 0.99) FROM market) AS p99 FROM market)
