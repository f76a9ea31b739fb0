-- uses: rank_correlations
SELECT * FROM rank_correlations
