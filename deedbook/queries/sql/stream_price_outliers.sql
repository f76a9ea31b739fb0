-- uses: raw_sales=feed, typed, price_fences
SELECT DISTINCT notice_id, published_at, borough, neighborhood, address, sale_date, sale_price,
    if(log_price < log_lower, 'low', 'high') AS side,
    pow(10, if(log_price < log_lower, log_lower, log_upper)) AS fence_price
FROM (SELECT *, log10(sale_price) AS log_price FROM typed WHERE sale_price >= 100)
JOIN price_fences ON log_price NOT BETWEEN log_lower AND log_upper
