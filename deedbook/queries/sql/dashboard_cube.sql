-- uses: filtered
SELECT * FROM (
    SELECT if(grouping(b) = 1, 'ALL', b) AS borough_name,
        if(grouping(t) = 1, 'ALL', t) AS property_type,
        if(grouping(q) = 1, 'ALL', 'Q' || q) AS sale_quarter,
        if(grouping(s) = 1, 'ALL', s) AS sale_season,
        if(grouping(p) = 1, 'ALL', p) AS price_category,
        count(*) AS total_transactions, fsum(price) AS total_sales_value,
        avg(price) AS avg_sale_price
    FROM (
        SELECT borough_name, property_type, sale_quarter, sale_season, price_category, sale_price
        FROM filtered
    ) AS sales(b, t, q, s, p, price)
    GROUP BY CUBE (b, t, q, s, p)
)
WHERE COLUMNS(*) IS NOT NULL
