SELECT column_name, ordinal_position::INTEGER AS column_position,
    CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE 'string' END
        AS data_type
FROM information_schema.columns WHERE table_name = 'raw_sales'
