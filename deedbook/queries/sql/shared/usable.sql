-- uses: classed
SELECT * FROM (
    SELECT * REPLACE (coalesce(
        nullif(year_built, 0),
        CASE WHEN borough IS NOT NULL
            THEN median(nullif(year_built, 0)) OVER (PARTITION BY borough) END
    ) AS year_built)
    FROM classed
)
WHERE sale_price >= 10000 AND land_square_feet IS NOT NULL AND gross_square_feet > 0
