-- uses: padded_market
WITH measured AS MATERIALIZED (
    SELECT row_no, measure, value FROM padded_market
    UNPIVOT INCLUDE NULLS (value FOR measure IN (
        sale_price, gross_square_feet, land_square_feet, building_age, price_per_sqft,
        residential_units, commercial_units, total_units
    ))
), paired AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.value AS x, b.value AS y,
        x IS NOT NULL AND y IS NOT NULL AS is_complete
    FROM measured AS a JOIN measured AS b USING (row_no)
), ranked AS (
    -- The first and the last position of a tie add up to twice its mean rank.
    SELECT *, rank() OVER by_x + count(*) OVER by_x AS rank_x,
        rank() OVER by_y + count(*) OVER by_y AS rank_y
    FROM paired
    WINDOW by_x AS (PARTITION BY measure_a, measure_b, is_complete ORDER BY x),
        by_y AS (PARTITION BY measure_a, measure_b, is_complete ORDER BY y)
)
SELECT measure_a, measure_b, count(*) FILTER (is_complete) AS n_sales,
    nullif(corr(rank_x, rank_y) FILTER (is_complete), 'NaN') AS rho
FROM ranked GROUP BY measure_a, measure_b
