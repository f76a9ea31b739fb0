-- uses: parsed
SELECT * FROM (
    SELECT * REPLACE (
        regexp_extract(tax_class_at_present, '(?s)^[\s\v\x85\pZ]*(.*?)[\s\v\x85\pZ]*$', 1)
            AS tax_class_at_present
    )
    FROM parsed
)
WHERE tax_class_at_present NOT IN ('', 'nan')
