"""Replay archived input by rebuilding CSV files and splitting notices into deliveries.

Archived rows are written unchanged, so backfills use the same code path as live input.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    format_string,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from deedbook.limits import max_task_rows
from deedbook.operators.lookup import KEY_COUNT_COLUMN, Lookup
from deedbook.storage.scratch import new_scratch_path


def restore_extracts(lines: DataFrame) -> str:
    """Rebuild CSV files from archived lines in a new scratch folder and return its path.

    Each output file is written by one task, so a file that exceeds the task row limit is split
    into consecutive parts under its ``file_id``. Every part starts with the header, and its
    ``skipped`` partition value stores the offset needed to preserve the original line numbers.
    """
    spark = lines.sparkSession
    keys = ["file_id", "part"]
    lines_with_part = lines.withColumn(
        "part", expr(f"line_no div {max_task_rows(spark)}")
    )
    file_window = Window.partitionBy("file_id").orderBy("part")
    n_preceding_lines = F.sum(KEY_COUNT_COLUMN).over(file_window) - col(
        KEY_COUNT_COLUMN
    )
    part_lookup = Lookup.of(
        lines_with_part.groupBy(*keys)
        .agg(
            count("*").alias(KEY_COUNT_COLUMN),
            F.min(struct("line_no", "line_text")).alias("header"),
        )
        .withColumn(
            "header", when(n_preceding_lines > 0, first("header").over(file_window))
        )
        .withColumn("skipped", greatest(n_preceding_lines - 1, lit(0))),
        keys,
    )
    repeated_headers = part_lookup.table.dropna().select(*keys, "header.*", "skipped")

    folder = new_scratch_path(spark, "extracts")
    (
        part_lookup.attach(lines_with_part)
        .drop("header")
        .unionByName(repeated_headers)
        .withColumn("part", format_string("%019d", "part"))
        .repartition(*keys)
        .sortWithinPartitions(*keys, "skipped", "line_no")
        .drop("line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*keys, "skipped")
        .text(folder)
    )
    return folder


def split_feed(notices: DataFrame, n_deliveries: int) -> str:
    """Hash-partition archived notices into deliveries in a new scratch folder and return its path.

    Partitioning ignores time, so versions of a sale can arrive out of order, as in the live feed.
    """
    folder = new_scratch_path(notices.sparkSession, "feed")
    delivery = pmod(xxhash64("notice_id"), lit(n_deliveries))
    notices.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
        folder
    )
    return folder
