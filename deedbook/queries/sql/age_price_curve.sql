-- uses: market
SELECT label AS borough_name, bin_lo, bin_lo + 20 AS bin_hi, bin_lo + 10 AS bin_mid,
    count(*) AS n_sales, median(sale_price) AS median_sale_price
FROM (SELECT *, unnest([borough_name, 'ALL']) AS label FROM market WHERE borough_name IS NOT NULL)
JOIN (SELECT unnest(range(0, 160, 20))::INTEGER AS bin_lo)
    ON building_age > bin_lo AND building_age <= bin_lo + 20
GROUP BY label, bin_lo
