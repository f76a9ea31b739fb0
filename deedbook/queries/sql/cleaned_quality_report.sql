-- uses: iqr_sales
WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM iqr_sales)
    ON COLUMNS(*) INTO NAME column_name VALUE n_null
), whole AS (
    SELECT count(*) AS n_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM iqr_sales)) AS n_duplicates,
        min(sale_price) AS min_price, max(sale_price) AS max_price,
        min(sale_year) AS min_year, max(sale_year) AS max_year,
        coalesce(list_sort(list(DISTINCT tax_class_at_present)), []) AS tax_classes
    FROM iqr_sales
)
SELECT column_name, n_null, figures.*
FROM (SELECT *, (SELECT whole FROM whole) AS figures FROM nulls)
