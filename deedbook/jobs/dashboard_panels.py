"""Publish all dashboard panels for each saved combination of the five filters."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.plans.dashboard import build_view_panels
from deedbook.plans.market import get_market_sales
from deedbook.sources.tables import OutputFolder, load_table, read_parquet, table_path
from deedbook.storage.scratch import checkpoint

TABLE = "dashboard_panels"

REQUIRED_COLUMNS = (
    "borough_name",
    "building_class_category",
    "gross_square_feet",
    "year_built",
    "sale_price",
    "sale_date",
)


def run(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the panels as CSV and return them.

    ``source`` is a directory with ``typed_sales``, ``property_types`` and ``dashboard_views``.
    """
    output = OutputFolder(spark, target, source)
    sales_df = read_parquet(spark, table_path(source, "typed_sales"), REQUIRED_COLUMNS)
    property_types_df = load_table(spark, source, "property_types")
    views_df = load_table(spark, source, "dashboard_views")
    panels_df = checkpoint(
        build_view_panels(get_market_sales(sales_df), property_types_df, views_df)
    )
    output.write_csv(
        TABLE, panels_df.orderBy("view_id", "panel", "borough_name", "category")
    )
    return panels_df
