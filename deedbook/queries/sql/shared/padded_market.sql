-- uses: market
-- One row of nulls is added, so that every measure has a group even without sales.
SELECT row_number() OVER () AS row_no, *
FROM (SELECT * FROM market UNION ALL BY NAME SELECT NULL::DOUBLE AS sale_price)
