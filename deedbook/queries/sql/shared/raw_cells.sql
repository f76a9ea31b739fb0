SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sales)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
