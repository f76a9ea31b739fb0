"""Build the analysis table from the raw snapshot, flagging suspect sales without dropping rows."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.plans.cleaning import analysis_table
from deedbook.schemas import RETAINED_COLUMNS
from deedbook.sources.tables import OutputFolder, read_parquet

TABLE = "analysis_table"


def run(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the analysis table as Parquet and return the written rows."""
    output = OutputFolder(spark, target, source)
    raw_df = read_parquet(spark, source, ["export_index", *RETAINED_COLUMNS])
    return output.write_parquet(TABLE, analysis_table(raw_df))
