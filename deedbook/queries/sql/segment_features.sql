-- uses: market
WITH places AS (
    SELECT neighborhood, count(*) AS n_sales, median(sale_price) AS median_price,
        median(price_per_sqft) AS median_ppsqft, median(gross_square_feet) AS median_sqft,
        median(building_age) AS median_age,
        count(*) FILTER (residential_units > 2) / count(*) AS share_multi
    FROM market GROUP BY neighborhood
), complete AS (
    SELECT * FROM places WHERE n_sales >= 50 AND COLUMNS(*) IS NOT NULL
), scales AS (
    SELECT neighborhood, log10(greatest(median_price, 1)) AS z_price,
        log10(greatest(median_ppsqft, 1)) AS z_ppsqft, log10(greatest(median_sqft, 1)) AS z_sqft,
        median_age AS z_age, share_multi AS z_multi
    FROM complete
), scores AS (
    SELECT neighborhood, coalesce(
        (COLUMNS('^z_') - avg(COLUMNS('^z_')) OVER ())
            / nullif(stddev_pop(COLUMNS('^z_')) OVER (), 0),
        0
    )
    FROM scales
)
SELECT * FROM complete JOIN scores USING (neighborhood)
