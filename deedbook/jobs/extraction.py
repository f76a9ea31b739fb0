"""Write CSV extracts to a Parquet snapshot for downstream stages, and audit it."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.jobs.support import REJECTED_LINES, log_report, write_tables
from deedbook.operators.profiling import audit_schema
from deedbook.plans import quality
from deedbook.schemas import RAW_SALES
from deedbook.sources.extracts import DELIVERY_ORDER, open_extracts
from deedbook.sources.tables import OutputFolder
from deedbook.storage.scratch import stage_to_parquet

SNAPSHOT = "raw_snapshot"
AUDIT = "schema_audit"


def run(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the snapshot, schema audit and rejected lines, and return the audit."""
    output = OutputFolder(spark, target, source)
    extracts = open_extracts(spark, source)
    records_df = stage_to_parquet(extracts.records())
    snapshot_df = records_df.selectExpr(*RAW_SALES)
    tables = {
        SNAPSHOT: lambda: snapshot_df,
        AUDIT: lambda: audit_schema(records_df, snapshot_df.columns, DELIVERY_ORDER),
        "snapshot_shape": lambda: log_report(
            "snapshot", quality.count_exact_duplicates(snapshot_df)
        ),
        "borough_counts": lambda: log_report(
            "records per borough", quality.count_by_borough(snapshot_df)
        ),
        REJECTED_LINES: extracts.rejects,
    }
    return write_tables(spark, output.write_parquet, tables)[AUDIT]
