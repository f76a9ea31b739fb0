"""Queries on the source CSV extracts, which are first restored from their archived lines."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.jobs import load_extracts
from deedbook.queries.inputs import restore_extract_folder
from deedbook.sources.extracts import open_extracts
from deedbook.storage.scratch import new_scratch_path


def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records from all files in the raw schema; write rejects to a separate table."""
    return load_extracts.run(
        spark, restore_extract_folder(spark, data_dir), new_scratch_path(spark, "load")
    )


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, unknown columns and the malformed line count for each file."""
    return (
        open_extracts(spark, restore_extract_folder(spark, data_dir))
        .validation()
        .drop("file_path")
    )


def rejected_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected lines with their location and reason, for reporting to the data provider."""
    rejected_df = open_extracts(
        spark, restore_extract_folder(spark, data_dir)
    ).rejects()
    return rejected_df.select("file_id", "line_no", "reason", "line_text")
