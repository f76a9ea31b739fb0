"""Stream CSV extracts from a landing folder into a typed table, ingesting each file once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deedbook.jobs.support import REJECTED_LINES, write_tables
from deedbook.operators.reshape import create_literal_df
from deedbook.plans.cleaning import parse_sales
from deedbook.schemas import PARSED_SALES, to_ddl
from deedbook.sources.extracts import TEXT_OPTIONS, parse_lines, with_source_metadata
from deedbook.sources.tables import OutputFolder
from deedbook.storage.location import Location
from deedbook.storage.scratch import short_lived_scratch
from deedbook.streaming.runner import TriggerConfig, build_file_stream_reader, start

TABLE = "ingested_sales"
COLUMNS = {"file_id": "bigint", **PARSED_SALES}


def start_extract_ingest(
    spark: SparkSession, source: str, target: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Stream each new file's typed records and rejected lines into separate tables.

    Files must land atomically. Each micro-batch has its own partition in both tables, so a retry
    after a failure overwrites the previous attempt.
    """
    output = OutputFolder(spark, target, source)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        partition = f"batch_id={batch_id}"
        with short_lived_scratch(spark):
            extracts = parse_lines(lines)
            tables = {
                f"{TABLE}/{partition}": lambda: parse_sales(
                    extracts.records(), keep=["file_id"]
                ),
                f"{REJECTED_LINES}/{partition}": extracts.rejects,
            }
            write_tables(lines.sparkSession, output.write_parquet, tables)

    text_df = (
        build_file_stream_reader(spark, source, pace)
        .options(**TEXT_OPTIONS)
        .text(str(source))
    )
    return start(
        with_source_metadata(text_df).writeStream.foreachBatch(write_batch),
        output,
        TABLE,
        pace,
    )


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """Read all records ingested so far."""
    location = Location(spark, target) / TABLE
    if not location.exists():
        return create_literal_df(spark, [], to_ddl(COLUMNS))
    return spark.read.schema(to_ddl(COLUMNS)).parquet(str(location)).drop("batch_id")
