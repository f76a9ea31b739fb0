"""SparkSession factory with the library's default settings. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming deduplication keeps state for every record seen, which would not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single report generates more classes than the default cache size of 100 and reuses many.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    name: str = "deedbook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(name).config(
        map=SESSION_SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
