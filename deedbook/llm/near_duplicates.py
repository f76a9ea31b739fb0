"""Near-duplicate detection using SetSketch LSH, a joint likelihood test and exact verification.

1. Sketch each document and collapse documents with identical shingle sets into one node.
2. Treat nodes that share a band of registers as candidates, unless the likelihood test over all
   their registers rules out the threshold. Group the candidates into connected components.
3. Verify pairs within each group on their full shingle sets. The verified links define the final
   components.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    substring,
    xxhash64,
)

from deedbook.llm.batches import (
    Batches,
    binary_values,
    map_batches,
    sizes_to_offsets,
    slice_text_batches,
)
from deedbook.llm.components import (
    connected_components,
    deduplicate_by_digest,
    assign_representatives,
    releasing_shuffles,
    store,
    checkpoint_lookup,
)
from deedbook.llm.group_links import find_links_within_groups
from deedbook.llm.setsketch import Comparison, SetSketch
from deedbook.llm.words import Words
from deedbook.operators.lookup import KEY_COUNT_COLUMN
from deedbook.storage.scratch import checkpoint

_SLICE_BYTES = 4 << 20
# A text with more shingles than this counts as multiple documents toward the block size.
_SHINGLES_PER_PLACE = 2048
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class Similarity:
    """Criteria for linking two documents by the Jaccard similarity of their word shingle sets.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is treated as a single
    shingle. For a pair exactly at the threshold, banding and the likelihood test each have a false
    negative rate of at most ``miss_rate``; the rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def sketch(self) -> SetSketch:
        """The SetSketch register layout for this threshold and miss rate."""
        return SetSketch.for_threshold(self.threshold, self.miss_rate)

    def summarise(self, batches: Batches) -> Batches:
        """Replace ``text`` with its shingle set's size, digest (null if empty) and registers."""
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            hashes, offsets = self._sets(batch["text"], Words.window_hashes)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:stop]) if stop > start else None
                for start, stop in pairwise(offsets)
            ]
            registers = self.sketch.registers(hashes, offsets)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "registers": [row.tobytes() for row in registers],
                }
            )

    def may_link(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Return a mask of the pairs that may meet the threshold according to their sketches."""

        def unpack_sketches(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            registers = binary_values(table["registers"], "<u2").reshape(len(table), -1)
            return registers, table["n_shingles"].to_numpy()

        comparison = Comparison.of(*unpack_sketches(left), *unpack_sketches(right))
        return comparison.may_reach(self.threshold, self.miss_rate)

    def links(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Return a mask of pairs meeting the threshold, using exact shingles and integer math."""
        texts = left["text"].chunks + ([] if right is left else right["text"].chunks)
        codes, offsets = self._sets(pa.concat_arrays(texts), Words.window_codes)
        sizes = np.diff(offsets)
        intersection = _count_intersections(codes, sizes, len(left), len(right))
        union = np.add.outer(sizes[: len(left)], sizes[-len(right) :]) - intersection
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator

    def _sets(
        self, texts: pa.Array, encode_shingles: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingles as a flat array with offsets."""
        words = Words.of(pc.ascii_lower(texts))
        values = encode_shingles(words, self.shingle_words, whole_if_short=True)
        offsets = sizes_to_offsets(
            words.window_counts(self.shingle_words, whole_if_short=True)
        )
        for start, stop in pairwise(offsets):
            values[start:stop].sort()
        is_new = np.ones(len(values) + 1, bool)
        is_new[1:-1] = values[1:] != values[:-1]
        is_new[offsets] = True
        return values[is_new[:-1]], sizes_to_offsets(is_new)[offsets]


def near_duplicate_components(
    docs_df: DataFrame, similarity: Similarity = Similarity(), block_size: int = 512
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept``.
    Null or blank texts are never linked. Rows that share an id are each evaluated on their own
    text, and duplicate rows get the same result. A null id represents a component only if it has no
    other id. ``block_size`` documents are compared at a time; it does not affect the result.
    """
    return _with_representatives(docs_df, similarity, block_size).selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: Similarity = Similarity(), block_size: int = 512
) -> DataFrame:
    """Keep one full row per component: the one with the minimum id, even if it is duplicated."""
    duplicates_df = (
        _with_representatives(docs_df, similarity, block_size)
        .groupBy("key", (col("key") == col("leader")).alias("leads"))
        .agg(count("*").alias(KEY_COUNT_COLUMN))
        .filter(~col("leads") | (col(KEY_COUNT_COLUMN) > 1))
    )
    duplicate_lookup = checkpoint_lookup(duplicates_df, "key")
    flagged_df = duplicate_lookup.attach(
        docs_df.select(_row_key(), struct("*").alias("row"))
    )
    deduplicated_df = flagged_df.filter(col("leads").isNull())
    if not duplicate_lookup.table.filter("leads").isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter("leads").dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")


def _row_key() -> Column:
    """Build a key that distinguishes rows by id and text hash. It sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64("text").alias("text")
    fields = doc_id.isNull().alias("is_null"), doc_id.alias("doc_id"), text_hash
    return struct(*fields).alias("key")


def _with_representatives(
    docs_df: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and component representative key (``leader``)."""
    texts_df = docs_df.select(_row_key(), "text")
    key_type = "struct<is_null boolean NOT NULL, doc_id long, text long NOT NULL>"
    schema = f"key {key_type}, n_shingles long, digest binary, registers binary"
    with releasing_shuffles(docs_df.sparkSession):
        typed_df = texts_df.withColumn("key", col("key").cast(key_type))
        sketches_df = checkpoint(map_batches(typed_df, similarity.summarise, schema))
        nodes_df, _ = store(
            deduplicate_by_digest(sketches_df, "key", "n_shingles", "registers")
        )
        candidate_links_df = _find_candidate_links(nodes_df, similarity, block_size)
        # Texts in more and larger buckets are more likely to link to many others.
        centrality_df = candidate_links_df.groupBy("node").agg(
            F.sum("n_blocks").alias("centrality")
        )
        groups_df = connected_components(candidate_links_df).join(centrality_df, "node")

        node_keys_df = nodes_df.selectExpr(
            "node", "first AS key", "n_shingles", KEY_COUNT_COLUMN
        )
        candidate_keys_df = groups_df.join(node_keys_df, "node")
        joined_df = (
            checkpoint_lookup(candidate_keys_df, "key")
            .attach(texts_df)
            .dropna(subset="node")
            .drop("key")
        )
        candidates_df, _ = store(joined_df.dropDuplicates(["node"]))
        weight = greatest(col("n_shingles") / _SHINGLES_PER_PLACE, lit(1.0))
        members_df = candidates_df.withColumns({"group": col("root"), "weight": weight})
        payloads_df = candidates_df.select("node", "text")
        links_df = find_links_within_groups(
            members_df, payloads_df, similarity.links, block_size
        )
        components_df = assign_representatives(nodes_df, links_df)
        representative_lookup = checkpoint_lookup(
            components_df.select("digest", "leader", KEY_COUNT_COLUMN), "digest"
        )
    assigned_df = representative_lookup.attach(sketches_df.drop("registers"))
    return assigned_df.select(
        "key", "n_shingles", coalesce("leader", "key").alias("leader")
    )


def _find_candidate_links(
    nodes_df: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    band_bytes = 2 * similarity.sketch.band_size
    buckets = (
        xxhash64(lit(band), substring("registers", 1 + band * band_bytes, band_bytes))
        for band in range(similarity.sketch.n_bands)
    )
    members_df = nodes_df.select(
        explode(array(*buckets)).alias("group"),
        "node",
        lit(1.0).alias("weight"),
        xxhash64("node").alias("centrality"),
    )
    sketches_df = nodes_df.select("node", "n_shingles", "registers")
    return find_links_within_groups(
        members_df, sketches_df, similarity.may_link, block_size
    )


def _count_intersections(
    codes: np.ndarray, sizes: np.ndarray, n_left: int, n_right: int
) -> np.ndarray:
    """Return pairwise intersection sizes of the first ``n_left`` and last ``n_right`` sets."""
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]
    chunk_ids, columns = np.divmod(
        sizes_to_offsets(is_shared)[codes[shared_mask]], _MATRIX_COLUMNS
    )
    order = np.argsort(chunk_ids, kind="stable")
    intersections = np.zeros((n_left, n_right), np.int64)
    for start, stop in pairwise(sizes_to_offsets(np.bincount(chunk_ids))):
        chunk = order[start:stop]
        membership = np.zeros((len(sizes), columns[chunk].max() + 1), np.float32)
        membership[set_ids[chunk], columns[chunk]] = 1
        intersections += (membership[:n_left] @ membership[-n_right:].T).astype(
            np.int64
        )
    return intersections
