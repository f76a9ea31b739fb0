"""Read and write a corpus as bit-packed token files ordered by ``doc_id``.

Tasks write the shards (see :mod:`deedbook.llm.token_shard`) of their sorted range partitions in
parallel. A Parquet manifest, written last, records each shard's offset in the global token stream.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from deedbook.errors import ConfigurationError
from deedbook.llm.batches import (
    Batches,
    binary_column,
    map_batches,
    sizes_to_offsets,
    split_by_size,
    slice_text_batches,
)
from deedbook.llm.token_shard import ShardReader, ShardWriter, min_bit_width
from deedbook.llm.tokenizing import SLICE_BYTES, TokenizerFile
from deedbook.operators.ranking import with_running_totals
from deedbook.storage.location import Location

IDS_PER_SHARD = 1 << 27

_IDS_PER_READ = 1 << 20
_SHARD_SCHEMA = (
    "file string, min_doc_id long, max_doc_id long, n_documents long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    path: str,
    eos_id: int = 0,
    shard_ids: int = IDS_PER_SHARD,
) -> DataFrame:
    """Write each document's token IDs plus ``eos_id`` to a new folder and return the manifest.

    Documents are sorted by ascending ``doc_id``, nulls first. Rows with the same ID are all
    written, ordered by a hash of their text. A null or empty text produces only the EOS token,
    documents never span shards, and empty input produces an empty manifest. Other columns are
    not read. ``path`` must be on a file system accessible to both Spark and PyArrow.
    """
    location = Location(docs.sparkSession, path)
    if location.has_entries():
        raise ConfigurationError(f"{path} is not empty")
    folder = str(location)
    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), "text")
    shards = map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        lambda batches: _write_shards(batches, tokenizer, folder, eos_id, shard_ids),
        _SHARD_SCHEMA,
    )
    with_offsets = with_running_totals(shards, ["file"], {"end": col("n_tokens")})
    manifest = with_offsets.withColumn("start", col("end") - col("n_tokens")).drop(
        "end"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with its file, ``doc_id`` range, counts and token start offset."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document.

    ``ids`` is binary (little-endian uint32) and ``start`` is the document's global token offset.
    If ``doc_ids`` gives an inclusive range, only the shards and blocks containing it are read.
    """
    folder = str(Location(spark, path))
    shards = read_manifest(spark, folder)
    if doc_ids:
        low, high = doc_ids
        shards = shards.filter((col("min_doc_id") <= high) & (col("max_doc_id") >= low))

    def read_shards(batches: Batches) -> Batches:
        fs, root = _resolve_file_system(folder)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{shard['file']}") as file:
                yield from _read_documents(ShardReader(file), shard["start"], doc_ids)

    repartitioned = shards.repartition(max(1, shards.count()))
    return map_batches(
        repartitioned, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI.

    PyArrow expects plain paths for local folders and ``s3:`` instead of ``s3a:`` or ``s3n:``.
    """
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder.removeprefix("file:")))


def _write_shards(
    batches: Batches, tokenizer: TokenizerFile, folder: str, eos_id: int, shard_ids: int
) -> Batches:
    """Write a partition's shards and yield a manifest row for each.

    Each shard is written to a temporary file and renamed once complete. Retries are idempotent.
    """
    fs, root = _resolve_file_system(folder)
    task = TaskContext.get()
    encoder = tokenizer.encoder()
    slices = slice_text_batches(batches, min(SLICE_BYTES, shard_ids))
    for shard_index, first_batch in enumerate(slices):
        name = f"shard-{task.partitionId():08d}-{shard_index:06d}.tok"
        temp_path = f"{root}/_{name}.{task.taskAttemptId()}"
        fs.create_dir(root)
        boundary_doc_ids = []
        with fs.open_output_stream(temp_path) as stream:
            writer = ShardWriter(stream, min_bit_width(encoder.n_ids))
            for batch in chain([first_batch], slices):
                writer.add(
                    batch["doc_id"], *encoder.encode_ended(batch["text"], eos_id)
                )
                non_null_ids = batch["doc_id"].drop_null()
                boundary_doc_ids += (
                    non_null_ids[:1].to_pylist() + non_null_ids[-1:].to_pylist()
                )
                if writer.n_ids >= shard_ids:
                    break
            writer.finish()
        fs.move(temp_path, f"{root}/{name}")
        stats = {
            "min_doc_id": min(boundary_doc_ids, default=None),
            "max_doc_id": max(boundary_doc_ids, default=None),
            "n_documents": writer.n_documents,
            "n_tokens": writer.n_ids,
        }
        columns = {key: pa.array([value], pa.int64()) for key, value in stats.items()}
        yield pa.record_batch({"file": [name]} | columns)


def _read_documents(
    reader: ShardReader, shard_start: int, doc_ids: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    documents = reader.documents
    if doc_ids:
        in_range = (doc_ids[0] <= documents["doc_id"]) & (
            documents["doc_id"] <= doc_ids[1]
        )
        documents = documents[in_range & ~documents["is_null"]]
    for start, stop in split_by_size(documents["n_ids"], _IDS_PER_READ):
        batch = documents[start:stop]
        token_start = batch["first"][0]
        offsets = sizes_to_offsets(batch["n_ids"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    batch["doc_id"].copy(), mask=batch["is_null"].copy()
                ),
                "start": shard_start + batch["first"],
                "n_tokens": np.diff(offsets),
                "ids": binary_column(
                    reader.read(token_start, token_start + offsets[-1]), offsets
                ),
            }
        )
