"""Assign sale IDs to the analysis table and write the result for downstream analyses."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.plans.cleaning import assign_sale_ids
from deedbook.schemas import TYPED_SALES
from deedbook.sources.tables import OutputFolder, read_parquet

TABLE = "typed_sales"


def run(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Add ``sale_id``, write the sales as Parquet and return the written table."""
    output = OutputFolder(spark, target, source)
    sales = read_parquet(
        spark, source, [name for name in TYPED_SALES if name != "sale_id"]
    )
    return output.write_parquet(TABLE, assign_sale_ids(sales))
