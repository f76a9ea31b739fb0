-- uses: market
SELECT sale_id, borough_name, sale_price, (rank() OVER city + count(*) OVER city) / 2 AS city_rank,
    count(*) OVER (PARTITION BY sale_price) AS n_tied,
    CASE WHEN borough_name IS NOT NULL THEN (rank() OVER borough + count(*) OVER borough) / 2 END
        AS borough_rank
FROM market
WINDOW city AS (ORDER BY sale_price), borough AS (PARTITION BY borough_name ORDER BY sale_price)
