-- uses: typed
SELECT *, sale_year - year_built AS age_at_sale, 2026 - year_built AS current_age
FROM (
    SELECT export_index, borough, block, lot, year_built::INTEGER AS year_built,
        year(sale_date)::INTEGER AS sale_year
    FROM typed
)
WHERE year_built BETWEEN 1800 AND sale_year
