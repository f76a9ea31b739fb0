-- uses: market
SELECT units::INTEGER AS units, count(sale_price) AS n_sales
FROM range(21) AS t(units)
LEFT JOIN market ON units = if(residential_units > 20, 20, residential_units)
GROUP BY units
