"""Find near-duplicate embeddings using tiled int8 dot products, with no false negatives.

Identical vectors are deduplicated into one node, and nodes are quantised in blocks. Each pair of
blocks is compared in a tile using only int8 codes. The dot product plus both quantisation errors
gives an upper bound on cosine similarity; full vectors are fetched only for candidate pairs whose
bound reaches the threshold.

The search is exhaustive: for ``n`` distinct vectors, compute is ``O(n^2)`` and shuffle size is
``O(n^2 / block_size)``. Each task holds two blocks and returns one row per vector.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from deedbook.llm.batches import map_groups
from deedbook.llm.components import (
    deduplicate_by_digest,
    assign_representatives,
    find_local_roots,
    releasing_shuffles,
    store,
    checkpoint_lookup,
)
from deedbook.operators.lookup import KEY_COUNT_COLUMN

_TILE_KEYS = ["dims", "low", "high"]
_STRIP_ROWS = 64
# Exceeds the rounding error of the few float32 operations that follow the exact dot product.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantised:
    """Unit vectors approximated as ``scales * codes``, with L2 error bounded by ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Normalise finite, non-zero vectors and quantise them to int8."""
        vectors, norms = _rescale_with_norms(vectors)
        unit_vectors = vectors / norms[:, None]
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None])
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(codes.astype(np.int8), scales, errors.astype(np.float32))

    def may_reach(self, other: "Quantised", threshold: float) -> np.ndarray:
        """Return a Boolean matrix of the pairs whose cosine similarity may reach ``threshold``.

        For vectors with errors ``e`` and ``f``, the dot product error is at most
        ``e + f + e f``, which is ``(1 + e)(1 + f) - 1``.
        """
        # BLAS has no int8 matmul, but floats represent these integers exactly.
        exact_dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        other_codes_t = other.codes.T.astype(exact_dtype)
        is_candidate = np.empty((len(self.codes), len(other.codes)), bool)
        for start in range(0, len(is_candidate), _STRIP_ROWS):
            rows = slice(start, start + _STRIP_ROWS)
            bound = self.codes[rows].astype(exact_dtype) @ other_codes_t
            bound *= np.outer(self.scales[rows], other.scales)
            bound += np.outer(1 + self.errors[rows], 1 + other.errors)
            is_candidate[rows] = bound >= 1 + threshold - _ROUNDING_TOLERANCE
        return is_candidate


def embedding_components(
    embeddings: DataFrame, threshold: float = 0.95, block_size: int = 4096
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (lowest reachable ID) and ``kept`` per row.

    Two rows match if the double-precision cosine similarity of their ``embedding`` values is at
    least ``threshold``. Vectors that are null, empty or zero, or contain a null or non-finite
    value, never match, nor do vectors of different lengths. Duplicate rows match each other, rows
    that share an ID are each compared by their own vector, and a null ID represents a component
    only if it has no other ID. Other columns are ignored. ``block_size`` never affects the result.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    digest = struct(*(xxhash64(lit(salt), "embedding").alias(salt) for salt in "ab"))
    hashed = embeddings.select(
        col("vec_id").cast("long"), "embedding", when(is_valid, digest).alias("digest")
    )
    with releasing_shuffles(embeddings.sparkSession):
        nodes, n_nodes = store(deduplicate_by_digest(hashed, "vec_id", "embedding"))
        candidates = _find_candidates(
            nodes, threshold, n_blocks=max(1, -(-n_nodes // block_size))
        )
        edges, _ = store(
            map_groups(
                candidates.join(
                    nodes.select("node", "embedding", KEY_COUNT_COLUMN), "node"
                ),
                _TILE_KEYS,
                lambda tile: _verify_candidates(tile, threshold),
                "node long, root long, n_links long",
            )
        )
        assignments = assign_representatives(nodes, edges)
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_stats = assignments.join(degrees, "node", "left").selectExpr(
        "digest",
        "leader",
        KEY_COUNT_COLUMN,
        f"coalesce(n_links, 0) + {KEY_COUNT_COLUMN} - 1 AS n_links",
    )
    return (
        checkpoint_lookup(node_stats, "digest")
        .attach(hashed)
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader, vec_id) AS component_id",
            "vec_id <=> coalesce(leader, vec_id) AS kept",
        )
    )


def _find_candidates(nodes: DataFrame, threshold: float, n_blocks: int) -> DataFrame:
    """Return the nodes that may have a match in each tile."""
    blocks = map_groups(
        nodes.select(
            size("embedding").alias("dims"),
            pmod(xxhash64("node"), lit(n_blocks)).alias("block"),
            "node",
            "embedding",
        ),
        ["dims", "block"],
        _quantise_block,
        "dims int, block long, nodes binary, codes binary, scales binary, errors binary",
    )
    tiles = blocks.withColumn("other", explode(sequence(lit(0), lit(n_blocks - 1))))
    return map_groups(
        tiles.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        ),
        _TILE_KEYS,
        lambda tile: _screen_candidates(tile, threshold),
        "dims int, low long, high long, node long, partners binary",
    )


def _vectors(table: pa.Table) -> np.ndarray:
    values = pc.list_flatten(table["embedding"]).to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their norms.

    Scaling by a power of two is exact and avoids overflow and underflow when squaring.
    """
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled, np.linalg.norm(scaled, axis=1)


def _quantise_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("node")
    arrays = {"nodes": block["node"].to_numpy()} | vars(Quantised.of(_vectors(block)))
    packed = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"dims": block["dims"][:1], "block": block["block"][:1]} | packed)


def _unpack_block(block: dict) -> tuple[np.ndarray, Quantised]:
    codes = np.frombuffer(block["codes"], np.int8).reshape(-1, block["dims"])
    scales, errors = (
        np.frombuffer(block[name], np.float32) for name in ("scales", "errors")
    )
    return np.frombuffer(block["nodes"], np.int64), Quantised(codes, scales, errors)


def _screen_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return candidates from both blocks. Each left node has a bitmask over the right ones."""
    blocks = {block["block"]: _unpack_block(block) for block in tile.to_pylist()}
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    nodes, bitmasks = np.zeros(0, np.int64), []
    if low in blocks and high in blocks:
        (left_nodes, left), (right_nodes, right) = blocks[low], blocks[high]
        is_candidate = left.may_reach(right, threshold)
        if low == high:
            is_candidate = np.triu(is_candidate, 1)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        nodes = np.concatenate([left_nodes[rows], right_nodes[columns]])
        bitmasks = [np.packbits(is_candidate[row, columns]).tobytes() for row in rows]
        bitmasks += [None] * len(columns)
    return (
        tile.select(_TILE_KEYS)
        .take(np.zeros_like(nodes))
        .append_column("node", [nodes])
        .append_column("partners", pa.array(bitmasks, pa.binary()))
    )


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify candidate pairs at full precision and return each matched node's degree and root."""
    tile = tile.sort_by("node")
    left = tile.filter(tile["partners"].is_valid())
    right = tile.filter(tile["partners"].is_null())
    left_vectors, left_norms = _rescale_with_norms(_vectors(left))
    right_vectors, right_norms = _rescale_with_norms(_vectors(right))
    left_counts = left[KEY_COUNT_COLUMN].to_numpy()
    right_counts = right[KEY_COUNT_COLUMN].to_numpy()
    adjacency = np.zeros((len(left), len(right)), bool)
    degrees = np.zeros(len(tile), np.int64)
    for row, bitmask in enumerate(left["partners"].to_pylist()):
        candidates = np.flatnonzero(np.unpackbits(np.frombuffer(bitmask, np.uint8)))
        similarities = (
            right_vectors[candidates]
            @ left_vectors[row]
            / (right_norms[candidates] * left_norms[row])
        )
        matches = candidates[similarities >= threshold]
        adjacency[row, matches] = True
        degrees[row] = right_counts[matches].sum()
        degrees[len(left) + matches] += left_counts[row]

    nodes_by_side = left["node"].to_numpy(), right["node"].to_numpy()
    nodes, roots = find_local_roots(*nodes_by_side, adjacency)
    n_links = np.zeros_like(nodes)
    np.add.at(n_links, np.searchsorted(nodes, np.concatenate(nodes_by_side)), degrees)
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )
