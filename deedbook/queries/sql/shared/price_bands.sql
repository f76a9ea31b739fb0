SELECT * FROM (
    VALUES (0, 300000, 'Low (<$300K)'), (300000, 600000, 'Mid-Low ($300K-$600K)'),
        (600000, 1000000, 'Mid-High ($600K-$1M)'), (1000000, 'inf'::DOUBLE, 'High (>$1M)')
) AS t(above, up_to, price_category)
