WITH texts AS (
    SELECT *, [
        regexp_extract(replace(text, ',', ''), '(?s)^[\s\v\x85\pZ]*(.*?)[\s\v\x85\pZ]*$', 1)
        FOR text IN [land_square_feet, gross_square_feet, sale_price]
    ] AS amount_texts,
    regexp_extract(sale_date, '(?s)^[\s\v\x85\pZ]*(.*?)[\s\v\x85\pZ]*$', 1) AS day_text
    FROM raw_sales
), numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
        FOR text IN amount_texts
    ] AS amounts,
    CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND day_text NOT LIKE '0000%' THEN try_cast(day_text[:10] AS DATE) END AS day
    FROM texts
)
SELECT * EXCLUDE (amount_texts, day_text, amounts, day) REPLACE (
    amounts[1] AS land_square_feet, amounts[2] AS gross_square_feet, amounts[3] AS sale_price,
    year_built::DOUBLE AS year_built, day AS sale_date
)
FROM numbers
