-- uses: market
SELECT building_class, row_number() OVER (ORDER BY count(*) DESC, building_class) AS class_rank
FROM market WHERE building_class IS NOT NULL GROUP BY building_class
