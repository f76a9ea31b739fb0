-- uses: area_bounds
SELECT DISTINCT * FROM usable
WHERE gross_square_feet BETWEEN (SELECT p1 FROM area_bounds) AND (SELECT p99 FROM area_bounds)
