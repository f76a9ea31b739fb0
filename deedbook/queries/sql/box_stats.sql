-- uses: class_ranks
WITH plotted(plot, group_label, x) AS (
    SELECT 'price_by_borough', borough_name, log_price FROM market
    UNION ALL SELECT 'unit_price_by_borough', borough_name, price_per_sqft FROM market
    WHERE price_per_sqft BETWEEN 20 AND (SELECT quantile_cont(price_per_sqft, 0.99) FROM market)
    UNION ALL SELECT 'price_by_class', building_class[:30], log_price
    FROM market JOIN class_ranks USING (building_class) WHERE class_rank <= 6
), boxes AS (
    SELECT plot, group_label, count(*) AS n_sales, quantile_cont(x, 0.25) AS q1,
        median(x) AS median_value, quantile_cont(x, 0.75) AS q3
    FROM plotted GROUP BY plot, group_label
)
SELECT plot, group_label, n_sales, q1, median_value, q3,
    least(min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
    greatest(max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
    (row_number() OVER (PARTITION BY plot ORDER BY median_value, group_label))::INTEGER
        AS median_rank
FROM boxes JOIN plotted USING (plot, group_label)
GROUP BY plot, group_label, n_sales, q1, median_value, q3
