"""Find connected members of each group in bounded tiles, without materializing all pairs.

Each group is split into blocks, and each block's members are compared with one another and with
the group's hub (its most central node). Members connected to the hub need no further comparison
with each other, so a large group of near-duplicates takes linear time. The remaining members are
then compared with every block, so no edge that would merge two components is missed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from deedbook.llm.batches import map_groups
from deedbook.llm.components import find_local_roots, store, checkpoint_lookup
from deedbook.operators.lookup import KEY_COUNT_COLUMN

PairMatcher = Callable[[pa.Table, pa.Table], np.ndarray]

# Batch tiny groups together, since the matcher's call overhead outweighs their comparisons.
_TINY_GROUP_WEIGHT = 4
_GROUPS_PER_BUNDLE = 12
_MIN_ROWS_FOR_SHORTCUT = 64


def find_links_within_groups(
    members: DataFrame, payloads: DataFrame, matcher: PairMatcher, block_size: int
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as matching all pairs per group.

    ``members`` has the columns ``group``, ``node``, ``weight`` (at least 1, summing to about
    ``block_size`` per block) and ``centrality`` (highest for the hub). ``payloads`` is a
    checkpointed table with one row per node. ``matcher`` takes two tables of payload rows and
    returns a Boolean matrix of matching pairs. Each member's first edge in a group also includes
    the group's ``n_blocks``.
    """
    groups = checkpoint_lookup(
        members.groupBy("group")
        .agg(
            count("*").alias(KEY_COUNT_COLUMN),
            _n_blocks(block_size).alias("n_blocks"),
            (F.sum("weight") <= min(_TINY_GROUP_WEIGHT, block_size)).alias("is_tiny"),
            max_by("node", "centrality").alias("hub"),
            bit_xor(xxhash64("node")).alias("signature"),
        )
        .filter(col(KEY_COUNT_COLUMN) > 1)
        # Deduplicate groups with identical members to avoid redundant comparisons.
        .dropDuplicates(["hub", "signature"]).drop("signature"),
        "group",
    )
    bundle_id = -1 - pmod(
        xxhash64("group"), lit(1 + groups.n_rows // _GROUPS_PER_BUNDLE)
    )
    hub = struct(col("hub").alias("node"), lit(1.0).alias("weight"))
    blocks = (
        groups.attach(members)
        .filter("node != hub")
        .select(
            *(
                when(~col("is_tiny"), col(name)).alias(name)
                for name in ("group", "hub")
            ),
            when(col("is_tiny"), bundle_id)
            .otherwise(_block_id("n_blocks"))
            .alias("block"),
            "n_blocks",
            inline(array(struct("node", "weight"), hub)),
        )
        .distinct()
    )
    block_results, _ = store(
        map_groups(
            blocks.join(payloads, "node"),
            ["group", "block"],
            lambda block: _compare_block(block, matcher),
            "group long, n_blocks long, node long, weight double, root long, is_apart boolean",
        )
    )
    edges = block_results.select("node", "root", "n_blocks")

    multi_block = block_results.filter("n_blocks > 1")
    if multi_block.filter("is_apart").isEmpty():
        return edges
    n_disconnected_blocks = _n_blocks(block_size, col("is_apart")).alias("n_apart")
    group_sizes = multi_block.groupBy("group").agg(
        count("*").alias(KEY_COUNT_COLUMN), n_disconnected_blocks
    )
    unresolved = (
        checkpoint_lookup(group_sizes, "group")
        .attach(multi_block)
        .filter("n_apart > 0")
    )
    tiles = _build_tiles(unresolved).join(payloads, "node")
    tile_keys = ["group", "apart_block", "block"]
    tile_edges = map_groups(
        tiles,
        tile_keys,
        lambda tile: _compare_tile(tile, matcher),
        "node long, root long",
    )
    return edges.unionByName(tile_edges, allowMissingColumns=True)


def _n_blocks(block_size: int, condition: Column | None = None) -> Column:
    weight = col("weight") if condition is None else when(condition, col("weight"))
    return ceil(F.sum(weight) / block_size)


def _block_id(n_blocks_column: str) -> Column:
    return pmod(xxhash64("group", "node"), col(n_blocks_column))


def _build_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of members disconnected from the hub (left) with every block in its group."""

    def build_side(
        df: DataFrame, is_left: bool, left_block: Column, right_block: Column
    ) -> DataFrame:
        block_columns = left_block.alias("apart_block"), right_block.alias("block")
        return df.select("group", "node", lit(is_left).alias("is_left"), *block_columns)

    def explode_block_ids(n_blocks_column: str) -> Column:
        return explode(sequence(lit(0), col(n_blocks_column) - 1))

    left = build_side(
        members.filter("is_apart"),
        True,
        _block_id("n_apart"),
        explode_block_ids("n_blocks"),
    )
    return left.union(
        build_side(members, False, explode_block_ids("n_apart"), _block_id("n_blocks"))
    )


def _compare_block(block: pa.Table, matcher: PairMatcher) -> pa.Table:
    block = block.sort_by("node")
    nodes = block["node"].to_numpy()
    hub_index = np.searchsorted(nodes, block["hub"][0].as_py() or 0)
    if len(block) < _MIN_ROWS_FOR_SHORTCUT:
        adjacency = matcher(block, block)
    else:
        adjacency = np.zeros((len(block), len(block)), bool)
        adjacency[hub_index] = matcher(block.slice(hub_index, 1), block)[0]
        if not adjacency[hub_index].all():
            unmatched = np.flatnonzero(~adjacency[hub_index])
            adjacency[unmatched] = matcher(block.take(unmatched), block)
    distinct_nodes, distinct_roots = find_local_roots(nodes, nodes, adjacency)
    roots = distinct_roots[np.searchsorted(distinct_nodes, nodes)]
    return (
        block.select(["group", "n_blocks", "node", "weight"])
        .append_column("root", [roots])
        .append_column("is_apart", [roots != roots[hub_index]])
    )


def _compare_tile(tile: pa.Table, matcher: PairMatcher) -> pa.Table:
    left = tile.filter(tile["is_left"])
    right = tile.filter(pc.invert(tile["is_left"]))
    if not len(left) or not len(right):
        return pa.table({"node": tile["node"][:0], "root": tile["node"][:0]})
    nodes_by_side = left["node"].to_numpy(), right["node"].to_numpy()
    nodes, roots = find_local_roots(*nodes_by_side, matcher(left, right))
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)
