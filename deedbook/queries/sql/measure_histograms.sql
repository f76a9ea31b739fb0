-- uses: market
WITH charted(histogram, bins, x) AS (
    SELECT 'log_price', 60, log_price FROM market
    UNION ALL SELECT 'log_area', 60, log10(gross_square_feet) FROM market
    WHERE gross_square_feet > 100
    UNION ALL SELECT 'log_price_per_sqft', 60, log10(price_per_sqft) FROM market
    WHERE price_per_sqft > 10
        AND price_per_sqft < (SELECT quantile_cont(price_per_sqft, 0.99) FROM market)
    UNION ALL SELECT 'capped_price', 60,
        least(sale_price, (SELECT quantile_cont(sale_price, 0.99) FROM market)) FROM market
    UNION ALL SELECT 'age', 50, building_age FROM market WHERE building_age BETWEEN 0 AND 200
), extents AS (
    SELECT histogram, bins, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo,
        max(x) + margin AS hi, median(x) AS median_value
    FROM charted GROUP BY histogram, bins
), counts AS (
    SELECT histogram, least(floor((x - lo) * bins / (hi - lo)), bins - 1)::INTEGER AS bin_no,
        count(*) AS n
    FROM charted JOIN extents USING (histogram, bins) GROUP BY ALL
)
SELECT histogram, bin_no, lo + bin_no * (hi - lo) / bins AS bin_lo,
    lo + (bin_no + 1) * (hi - lo) / bins AS bin_hi, coalesce(n, 0) AS n_sales, median_value
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin_no FROM extents)
LEFT JOIN counts USING (histogram, bin_no)
