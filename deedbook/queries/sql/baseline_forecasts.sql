-- uses: market
WITH grains(grain, borough_name, neighborhood, period, sale_price) AS (
    SELECT 'city', 'ALL', 'ALL', period, sale_price FROM market
    UNION ALL SELECT 'borough', borough_name, 'ALL', period, sale_price FROM market
    UNION ALL SELECT 'neighborhood', borough_name, neighborhood, period, sale_price FROM market
), points AS (
    SELECT grain, borough_name, neighborhood, period,
        (row_number() OVER (PARTITION BY grain, borough_name, neighborhood ORDER BY period) - 9)
            ::INTEGER AS horizon,
        median(sale_price) AS actual
    FROM grains WHERE borough_name IS NOT NULL AND neighborhood IS NOT NULL AND period IS NOT NULL
    GROUP BY grain, borough_name, neighborhood, period
)
SELECT *, max(actual) FILTER (horizon = 0) OVER series AS naive_forecast,
    avg(actual) FILTER (horizon <= 0) OVER series AS mean_forecast
FROM points WINDOW series AS (PARTITION BY grain, borough_name, neighborhood) QUALIFY horizon > 0
