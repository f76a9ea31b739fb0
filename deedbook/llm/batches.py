"""Helpers for running the subpackage's NumPy kernels on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from deedbook.storage.location import Location
from deedbook.storage.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]


@cache
def ship_library(spark: SparkSession) -> None:
    """Ship the package to executors, unless it was loaded from an archive they already have."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Location(spark, f"{new_scratch_path(spark, package_dir.name)}.zip")
    target.publish_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(target))


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship the package to executors and run ``kernel`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def map_groups(
    df: DataFrame,
    keys: Iterable[str],
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Ship the package and run ``kernel`` with ``applyInArrow``. Callers must bound group size."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: kernel(group), schema)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` ranges that exceed ``target_size`` by at most their last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def slice_text_batches(batches: Iterable[pa.RecordBatch], n_bytes: int) -> Batches:
    """Yield slices with about ``n_bytes`` of ``text`` each, to bound a kernel's memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in split_by_size(sizes, n_bytes):
            yield batch.slice(start, stop - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the byte offsets of each text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def binary_values(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Concatenate a binary column's values and interpret them as an array of ``dtype``."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
