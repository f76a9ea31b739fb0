"""Shared helpers for reading file streams and starting streaming queries."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from deedbook.errors import MissingInputError
from deedbook.schemas import SALE_FEED, to_ddl
from deedbook.sources.tables import OutputFolder
from deedbook.storage.location import Location

# By default, Spark silently skips files more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum files per micro-batch and the trigger interval.

    Without an ``interval`` (e.g. ``"1 minute"``), the query processes the available files and stops.
    """

    max_files: int = 1000
    interval: str | None = None


def build_file_stream_reader(
    spark: SparkSession, source_dir: str, trigger_config: TriggerConfig
) -> DataStreamReader:
    """Build a recursive file stream reader with no file age limit. ``source_dir`` must exist."""
    if not Location(spark, source_dir).exists():
        raise MissingInputError(f"no folder at {source_dir}")
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=trigger_config.max_files,
        maxFileAge=_UNLIMITED_FILE_AGE,
    )


def read_feed(
    spark: SparkSession, source_dir: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream sale notices from the Parquet files under ``source_dir``."""
    return (
        build_file_stream_reader(spark, source_dir, trigger_config)
        .schema(to_ddl(SALE_FEED))
        .parquet(str(source_dir))
    )


def start(
    writer: DataStreamWriter,
    output: OutputFolder,
    name: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start or resume a streaming query, storing its checkpoint alongside its output."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    checkpoint = output.path(f"_checkpoints/{name}")
    return writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()


def append_deduplicated(
    df: DataFrame,
    dedup_key: Column,
    output: OutputFolder,
    name: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Append the first row for each ``dedup_key`` to the Parquet table ``name``.

    Duplicates can arrive months late, so there is no watermark and state never expires. Keep keys
    short and use the RocksDB state store, as :func:`deedbook.session.build_session` does.
    """
    keyed_df = _deduplicate_arrow_batches(df).withColumn("_identity", dedup_key)
    deduplicated_df = keyed_df.dropDuplicates(["_identity"]).drop("_identity")
    writer = deduplicated_df.writeStream.format("parquet").option(
        "path", output.path(name)
    )
    return start(writer, output, name, trigger_config)


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch.

    Streaming deduplication shuffles before dropping any rows, so without this step all copies of a
    heavily duplicated row would go to one task and cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
