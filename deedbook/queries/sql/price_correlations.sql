-- uses: rank_correlations
SELECT measure_a AS measure, n_sales, round_even(exact.rho * 1000, 0) / 1000 AS rho,
    (row_number() OVER (ORDER BY exact.rho DESC NULLS LAST, measure_a))::INTEGER AS sort_rank
FROM rank_correlations AS exact WHERE measure_b = 'sale_price' AND measure_a <> measure_b
