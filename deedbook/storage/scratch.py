"""Scratch storage for intermediate results that are reused and must survive executor loss.

Results are written to the shared folder set by ``spark.checkpoint.dir``. The setting is optional
only in local mode, which falls back to a folder in the system temporary directory.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from deedbook.errors import ConfigurationError
from deedbook.storage.location import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all of the session's executors."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_DIR} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_run_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _run_folders_lock:
        if app_id not in _run_folders:
            folder = str(TemporaryFolder(spark, get_shared_folder(spark), "deedbook"))
            if spark.sparkContext.getCheckpointDir() is None:
                spark.sparkContext.setCheckpointDir(folder)
            _run_folders[app_id] = folder
        return _run_folders[app_id]


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete data this thread staged in the block, so streams do not fill the disk."""
    folder = TemporaryFolder(spark, _get_run_folder(spark), "batch")
    token = _scoped_folder.set(str(folder))
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path scoped to the active :func:`short_lived_scratch` or the application."""
    return (
        f"{_scoped_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialise a large DataFrame as Parquet, so later scans can be pruned and split."""
    path = new_scratch_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise an aggregated DataFrame as a reliable checkpoint."""
    _get_run_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, count("*").alias("n_rows")))
    return checkpointed, observation.get["n_rows"]
