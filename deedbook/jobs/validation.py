"""Check each input CSV file for missing columns and malformed records before it is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from deedbook.jobs.support import log_report
from deedbook.sources.extracts import open_extracts
from deedbook.sources.tables import OutputFolder

TABLE = "file_validation"


def run(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write one row per file as Parquet, log how many files are valid, and return the rows."""
    output = OutputFolder(spark, target, source)
    results = output.write_parquet(TABLE, open_extracts(spark, source).validation())
    log_report(
        "files",
        results.agg(count("*").alias("checked"), count_if("is_valid").alias("valid")),
    )
    return results
