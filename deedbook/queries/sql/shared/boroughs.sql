SELECT * FROM (
    VALUES (1, 'Manhattan', 5), (2, 'Bronx', 2), (3, 'Brooklyn', 4), (4, 'Queens', 3),
        (5, 'Staten Island', 1)
) AS t(borough, borough_name, display_order)
