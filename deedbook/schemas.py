"""Input table schemas, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# A sale record as received from the source. Amounts and the date are unparsed strings.
RAW_SALES: Schema = {
    "export_index": "bigint",
    "borough": "int",
    "neighborhood": "string",
    "building_class_category": "string",
    "tax_class_at_present": "string",
    "block": "bigint",
    "lot": "int",
    "ease_ment": "string",
    "building_class_at_present": "string",
    "address": "string",
    "apartment_number": "string",
    "zip_code": "int",
    "residential_units": "int",
    "commercial_units": "int",
    "total_units": "int",
    "land_square_feet": "string",
    "gross_square_feet": "string",
    "year_built": "int",
    "tax_class_at_time_of_sale": "int",
    "building_class_at_time_of_sale": "string",
    "sale_price": "string",
    "sale_date": "string",
}

# A leftover index and two mostly blank columns. Cleaning drops them and extracts may omit them.
UNUSED_COLUMNS = ("export_index", "ease_ment", "apartment_number")
RETAINED_COLUMNS = tuple(name for name in RAW_SALES if name not in UNUSED_COLUMNS)
AMOUNT_COLUMNS = ("land_square_feet", "gross_square_feet", "sale_price")

# The retained columns with their data types after parsing.
PARSED_SALES: Schema = (
    {name: RAW_SALES[name] for name in RETAINED_COLUMNS}
    | dict.fromkeys((*AMOUNT_COLUMNS, "year_built"), "double")
    | {"sale_date": "date"}
)

# The stored table read by downstream analyses. ``sale_id`` is unique.
TYPED_SALES: Schema = {
    "sale_id": "bigint",
    "borough_name": "string",
    "neighborhood": "string",
    "building_class_category": "string",
    "tax_class_at_present": "string",
    "address": "string",
    "zip_code": "int",
    "residential_units": "int",
    "commercial_units": "int",
    "total_units": "int",
    "land_square_feet": "double",
    "gross_square_feet": "double",
    "year_built": "double",
    "sale_price": "double",
    "sale_date": "timestamp_ntz",
}

# Change feed of sales. Each notice is a new sale or a corrected version of an earlier one.
SALE_FEED: Schema = {"notice_id": "bigint", "published_at": "timestamp_ntz"} | {
    name: data_type for name, data_type in RAW_SALES.items() if name != "export_index"
}

# The archive of source CSV extracts, one row per line.
EXTRACT_LINES: Schema = {
    "file_id": "bigint",
    "line_no": "bigint",
    "line_text": "string",
}

# Maps two-digit building class codes to dashboard property types. ``class_code`` is unique.
PROPERTY_TYPES: Schema = {"class_code": "string", "property_type": "string"}

# Saved settings of the five dashboard filters.
DASHBOARD_VIEWS: Schema = {
    "view_id": "bigint",
    "borough_names": "array<string>",
    "type_groups": "array<string>",
    "seasons": "array<string>",
    "price_categories": "array<string>",
    "quarters": "array<int>",
}

TABLES: Mapping[str, Schema] = {
    "raw_sales": RAW_SALES,
    "typed_sales": TYPED_SALES,
    "sale_feed": SALE_FEED,
    "extract_lines": EXTRACT_LINES,
    "property_types": PROPERTY_TYPES,
    "dashboard_views": DASHBOARD_VIEWS,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
