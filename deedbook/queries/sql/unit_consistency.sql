SELECT *, total_units::BIGINT - residential_units - commercial_units AS unit_gap,
    coalesce(unit_gap = 0, false) AS is_consistent
FROM (
    SELECT export_index, borough, block, lot, coalesce(residential_units, 0) AS residential_units,
        coalesce(commercial_units, 0) AS commercial_units, total_units
    FROM raw_sales
)
