"""Load CSV extracts into a single raw table and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.jobs.support import REJECTED_LINES, write_tables
from deedbook.schemas import RAW_SALES
from deedbook.sources.extracts import open_extracts
from deedbook.sources.tables import OutputFolder

RECORDS = "records"


def run(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the accepted records and the rejected lines as Parquet, and return the records."""
    output = OutputFolder(spark, target, source)
    extracts = open_extracts(spark, source)
    tables = {
        RECORDS: lambda: extracts.records().selectExpr("file_id", *RAW_SALES),
        REJECTED_LINES: extracts.rejects,
    }
    return write_tables(spark, output.write_parquet, tables)[RECORDS]
