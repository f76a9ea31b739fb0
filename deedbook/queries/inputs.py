"""Shared helpers for loading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.plans.market import get_market_sales
from deedbook.sources.archive import restore_extracts
from deedbook.sources.tables import load_table


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sales table."""
    return load_table(spark, data_dir, "raw_sales")


def load_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the market sales from the typed sales table."""
    return get_market_sales(load_table(spark, data_dir, "typed_sales"))


def restore_extract_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the source CSV extracts from their archived lines and return the directory path."""
    return restore_extracts(load_table(spark, data_dir, "extract_lines"))
