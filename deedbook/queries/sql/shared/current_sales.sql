-- uses: raw_sales=feed, typed
SELECT * FROM (
    SELECT notice_id, published_at,
        regexp_extract(coalesce(apartment_number, ''), '(?s)^[\s\v\x85\pZ]*(.*?)[\s\v\x85\pZ]*$', 1)
            AS apartment_number,
        * EXCLUDE (notice_id, published_at, apartment_number, ease_ment)
    FROM typed
    WHERE borough IS NOT NULL AND block IS NOT NULL AND lot IS NOT NULL AND sale_date IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY borough, block, lot, apartment_number, sale_date
    ORDER BY published_at DESC, notice_id DESC
) = 1
