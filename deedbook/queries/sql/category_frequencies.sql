-- uses: market
SELECT column_name, category, count(*) AS n_sales,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::INTEGER
        AS frequency_rank,
    round_even(count(*) / (SELECT count(*) FROM market) * 100 * 10, 0) / 10 AS pct,
    count(*) OVER (PARTITION BY column_name) AS n_unique
FROM (
    SELECT borough_name, building_class AS building_class_category, tax_class_at_present FROM market
) UNPIVOT (category FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, category QUALIFY frequency_rank <= 8
