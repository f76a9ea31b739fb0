-- uses: mapped
SELECT borough_name,
    (row_number() OVER (PARTITION BY borough_name ORDER BY med_price DESC, neighborhood))::INTEGER
        AS borough_rank,
    neighborhood,
    coalesce(array_to_string([
        upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(neighborhood, '\pL+|\PL+')
    ], ''), '') AS label,
    n_sales, med_price, med_psqft
FROM mapped QUALIFY borough_rank <= 2
