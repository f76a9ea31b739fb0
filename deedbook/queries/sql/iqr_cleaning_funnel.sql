-- uses: row_steps, area_bounds
WITH n AS (
    SELECT count(*) AS usable,
        count(*) FILTER (gross_square_feet < (SELECT low_fence FROM area_bounds)) AS below,
        count(*) FILTER (gross_square_feet > (SELECT high_fence FROM area_bounds)) AS above
    FROM usable
)
SELECT * FROM row_steps
UNION ALL SELECT 'below_fence', 6, usable, usable - below - above, below FROM n
UNION ALL SELECT 'above_fence', 6, usable, usable - below - above, above FROM n
