-- uses: market
SELECT label AS borough_name, period, count(*) AS n_sales,
    quantile_cont(sale_price, 0.25) AS p25_price, median(sale_price) AS median_price,
    quantile_cont(sale_price, 0.75) AS p75_price
FROM (SELECT *, unnest([borough_name, 'ALL']) AS label FROM market)
WHERE label IS NOT NULL AND period IS NOT NULL GROUP BY label, period
