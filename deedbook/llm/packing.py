"""Pack documents into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so the packing is planned on the histogram of their
lengths, which has at most ``capacity`` entries regardless of corpus size. Spark then ranks the
pieces of each length and assigns them to the planned slots.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from deedbook.llm.batches import (
    Batches,
    binary_column,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from deedbook.llm.tokenizing import SLICE_BYTES, TokenizerFile
from deedbook.storage.scratch import stage_to_parquet

CAPACITY = 2048

# Pieces of each length are ranked in groups. The total group count is at most this value plus
# one per length, which bounds the size of the broadcast placement table.
_MAX_RANK_GROUPS = 1 << 18
_MIN_GROUP_PIECES = 64

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_documents(
    docs_df: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. Each row has ``doc_id``, ``piece`` (zero-based), ``start`` in the
    document, ``length``, ``ids_crc32`` (of the ids as little-endian uint32) and ``ids`` (binary, in
    the narrowest unsigned type that fits the vocabulary). Null or empty text yields one piece with
    only ``eos_id``. Null or duplicate document ids are allowed, and other columns are not read.
    """

    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = tokenizer.encoder()
        for batch in slice_text_batches(batches, SLICE_BYTES):
            ids, offsets = encoder.encode_ended(batch["text"], eos_id)
            sizes = np.diff(offsets)
            n_pieces = -(-sizes // capacity)
            row_indices = np.repeat(np.arange(len(sizes)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(sizes), n_pieces)
            lengths = np.minimum(
                sizes[row_indices] - piece_indices * capacity, capacity
            )
            bounds = sizes_to_offsets(lengths)
            checksums = list(map(zlib.crc32, np.split(ids.astype("<u4"), bounds[1:-1])))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids_crc32": pa.array(checksums, pa.int64()),
                    "ids": binary_column(
                        ids.astype(np.min_scalar_type(encoder.n_ids - 1)), bounds
                    ),
                }
            )

    texts_df = docs_df.select(col("doc_id").cast("long"), "text")
    return map_batches(texts_df, tokenize_and_split, f"{_PIECE_SCHEMA}, ids binary")


def pack_pieces(pieces_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row, including
    duplicates, gets its own slot. Pieces of equal length are distributed by input position, which
    avoids skew even for identical rows. Empty input produces no sequences.
    """
    spark = pieces_df.sparkSession
    input_df = pieces_df.drop("sequence_id", "offset")
    row_id = monotonically_increasing_id().alias("serial")
    staged_df = stage_to_parquet(
        input_df.select("length", row_id, struct("*").alias("row"))
    )
    counts = dict(staged_df.groupBy("length").count().take(capacity + 1))
    if not counts.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    grouped_df = _assign_rank_groups(staged_df, counts)
    placements_df = _get_placements_by_group(
        grouped_df,
        _create_dataframe(
            spark, _plan_placements(counts, capacity), _PLACEMENT_COLUMNS
        ),
    )
    rank_in_group = row_number().over(
        Window.partitionBy("length", "group").orderBy("serial")
    )
    packed_df = (
        grouped_df.withColumn("within", rank_in_group)
        .join(broadcast(placements_df), ["length", "group"])
        .withColumn("rank", col("earlier") + col("within") - 1)
        .filter("first_rank <= rank AND rank < end_rank")
    )
    return packed_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts by length) and repeat counts that cover all pieces.

    Each sequence takes the longest remaining piece and the combination of others that minimizes
    slack. The next sequence would be identical, so a pattern repeats while enough pieces remain.
    """
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    while remaining:
        longest = next(iter(remaining))
        available = remaining | {longest: remaining[longest] - 1}
        pattern = Counter(
            [longest, *find_best_fit_subset(available, capacity - longest)]
        )
        repeats = min(remaining[length] // n for length, n in pattern.items())
        for length, n in pattern.items():
            remaining[length] -= n * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def find_best_fit_subset(available: Mapping[int, int], capacity: int) -> list[int]:
    """Return the lengths with the largest sum up to ``capacity``, using a subset-sum bitset.

    Lengths are tried in the given order until an exact fit is found. Passing the longest first
    saves short pieces for the gaps that only they can fill.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps: list[tuple[int, int]] = []
    for length, count in available.items():
        if length > capacity:
            continue
        for _ in range(count):
            next_reachable = (reachable | reachable << length) & capacity_mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break
    total, subset = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            subset.append(length)
            total -= length
    return subset


def _plan_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``_PLACEMENT_COLUMNS`` rows that map each length's rank ranges to sequences."""
    assigned, sequence_id = Counter(), 0
    for pattern, repeats in plan_sequences(counts, capacity):
        offset = 0
        for length, n in pattern.items():
            yield length, assigned[length], assigned[
                length
            ] + n * repeats, n, sequence_id, offset
            assigned[length] += n * repeats
            offset += n * length
        sequence_id += repeats


def _assign_rank_groups(pieces_df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a ``group`` salt for ranking, splitting frequent lengths across multiple groups."""
    group_size = max(_MIN_GROUP_PIECES, -(-sum(counts.values()) // _MAX_RANK_GROUPS))
    n_groups = ((length, -(-count // group_size)) for length, count in counts.items())
    n_groups_df = broadcast(
        _create_dataframe(pieces_df.sparkSession, n_groups, ("length", "n_groups"))
    )
    salt = pmod(xxhash64("serial"), col("n_groups"))
    return pieces_df.join(n_groups_df, "length").withColumn("group", salt)


def _get_placements_by_group(
    pieces_df: DataFrame, placements_df: DataFrame
) -> DataFrame:
    """Return each group's rank offset (``earlier``) and the placements overlapping its ranks.

    Groups and placements partition the same ranks into ranges, so the result has fewer rows than
    both combined. This avoids joining each piece to every placement of its length.
    """
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    return (
        pieces_df.groupBy("length", "group")
        .count()
        .withColumn("earlier", running_count - col("count"))
        .join(broadcast(placements_df), "length")
        .filter("first_rank < earlier + count AND earlier < end_rank")
        .drop("count")
    )


def _create_dataframe(
    spark: SparkSession, rows: Iterator[tuple], names: tuple[str, ...]
) -> DataFrame:
    columns = np.array(list(rows), np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(dict(zip(names, columns))))
