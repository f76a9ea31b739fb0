-- uses: row_steps, etl_clean
WITH n AS (
    SELECT count(*) AS usable,
        count(*) FILTER (gross_square_feet < (SELECT p1 FROM area_bounds)) AS below,
        count(*) FILTER (gross_square_feet > (SELECT p99 FROM area_bounds)) AS above,
        count(*) - below - above AS trimmed, (SELECT count(*) FROM etl_clean) AS clean
    FROM usable
)
SELECT * FROM row_steps
UNION ALL SELECT 'below_p1', 6, usable, trimmed, below FROM n
UNION ALL SELECT 'above_p99', 6, usable, trimmed, above FROM n
UNION ALL SELECT 'duplicate', 7, trimmed, clean, trimmed - clean FROM n
