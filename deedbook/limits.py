"""Size limits that control when an operator splits its work, read from the Spark session config.

The limits only select an execution strategy. They never affect results.
"""

from pyspark.sql import SparkSession

MAX_TASK_ROWS = "spark.deedbook.maxTaskRows"
MAX_BROADCAST_ROWS = "spark.deedbook.maxBroadcastRows"


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may hold or sort."""
    return int(spark.conf.get(MAX_TASK_ROWS, "400000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))
