-- uses: usable
WITH priced AS (
    SELECT * FROM classed WHERE sale_price >= 10000
), measured AS (
    SELECT * FROM priced WHERE gross_square_feet IS NOT NULL AND land_square_feet IS NOT NULL
), sizes AS (
    SELECT [
        (SELECT count(*) FROM parsed), (SELECT count(*) FROM classed),
        (SELECT count(*) FROM classed), (SELECT count(*) FROM priced),
        (SELECT count(*) FROM measured), (SELECT count(*) FROM usable)
    ] AS n
), reasons(reason, step_no, n_rows) AS (
    SELECT 'blank_tax_class', 1, n[1] - n[2] FROM sizes
    UNION ALL SELECT 'zero_year', 2, count(*) FROM classed WHERE year_built = 0
    UNION ALL SELECT 'null_price', 3, count(*) FROM classed WHERE sale_price IS NULL
    UNION ALL SELECT 'zero_price', 3, count(*) FROM classed WHERE sale_price = 0
    UNION ALL SELECT 'low_price', 3, count(*) FROM classed WHERE sale_price < 10000
    UNION ALL SELECT 'null_gross', 4, count(*) FROM priced WHERE gross_square_feet IS NULL
    UNION ALL SELECT 'null_land', 4, count(*) FROM priced WHERE land_square_feet IS NULL
    UNION ALL SELECT 'non_positive_gross', 5, count(*) FROM measured WHERE gross_square_feet <= 0
)
SELECT reason, step_no, (SELECT n FROM sizes)[step_no] AS rows_in,
    (SELECT n FROM sizes)[step_no + 1] AS rows_out, n_rows
FROM reasons
