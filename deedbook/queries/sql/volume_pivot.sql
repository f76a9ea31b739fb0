-- uses: market, boroughs
SELECT borough_name, display_order, n[1] AS n_jan, n[2] AS n_feb, n[3] AS n_mar, n[4] AS n_apr,
    n[5] AS n_may, n[6] AS n_jun, n[7] AS n_jul, n[8] AS n_aug, n[9] AS n_sep, n[10] AS n_oct,
    n[11] AS n_nov, n[12] AS n_dec
FROM boroughs LEFT JOIN (
    SELECT borough_name, histogram(month(sale_date))::MAP(BIGINT, BIGINT) AS n
    FROM market GROUP BY borough_name
) USING (borough_name)
