"""Connected components of the duplicate graph, computed within each task and then across tasks."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    when,
)

from deedbook.limits import max_task_rows
from deedbook.llm.batches import Batches, map_batches
from deedbook.operators.lookup import KEY_COUNT_COLUMN, Lookup, join_salted
from deedbook.storage.scratch import checkpoint, checkpoint_and_count

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each checkpoint instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def store(df: DataFrame, rows_per_task: int = 20_000) -> tuple[DataFrame, int]:
    """Checkpoint and count ``df``, coalescing small results into fewer partitions."""
    checkpointed, n_rows = checkpoint_and_count(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return checkpointed.coalesce(max(n_cores, n_rows // rows_per_task)), n_rows


def checkpoint_lookup(df: DataFrame, key: str) -> Lookup:
    """Checkpoint a lookup with one row per key. Joins broadcast it if small, or use salting."""
    checkpointed, n_rows = store(df)
    return Lookup(checkpointed, [key], n_rows)


def deduplicate_by_digest(
    df: DataFrame, order_by: Column | str, *payload_columns: str
) -> DataFrame:
    """Return one ``node`` per non-null ``digest``, with its row count in ``KEY_COUNT_COLUMN``.

    ``first`` holds the minimum ``order_by`` value. Checkpoint the result before using it, as node
    IDs are nondeterministic until then.
    """
    return (
        df.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            count("*").alias(KEY_COUNT_COLUMN),
            F.min(order_by).alias("first"),
            *(first(name).alias(name) for name in payload_columns),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def find_local_roots(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes and the smallest node reachable from each.

    This reduces the adjacency matrix to one edge per node while preserving connectivity.
    """
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes.copy()
    right_indices = indices[len(left) :]
    for row in np.flatnonzero(adjacency.any(axis=1)):
        roots_to_merge = np.append(
            roots[right_indices[adjacency[row]]], roots[indices[row]]
        )
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return nodes, roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``root``, the smallest node in its component.

    Input edges point from a ``node`` to a smaller ``root``. In each iteration, every task first
    reduces its bounded partition of edges to star graphs. Across tasks, each node's edge to its
    smallest neighbour is then redirected to that neighbour's own smallest neighbour (pointer
    jumping), and all other edges move to the smallest neighbours of their endpoints (Liu and
    Tarjan, 2019). This repeats until only stars remain.
    """
    while True:
        edges, n_edges = checkpoint_and_count(
            edges.filter("node != root").select("node", "root")
        )
        n_partitions = max(1, -(-n_edges // max_task_rows(edges.sparkSession)))
        star_edges = checkpoint(
            map_batches(
                edges.repartition(n_partitions),
                _reduce_to_star_edges,
                "node long, root long",
            )
        )
        if n_partitions == 1:
            return star_edges
        edges = checkpoint(star_edges.filter("node != root").distinct())
        endpoints = edges.selectExpr(
            "stack(2, node, root, root, NULL) AS (node, lower)"
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("lower").alias("low"), count("*").alias(KEY_COUNT_COLUMN)
        )
        observation = Observation()
        is_inner = col("low").isNotNull() & (col(KEY_COUNT_COLUMN) > 1)
        nodes = checkpoint(
            node_stats.observe(observation, count_if(is_inner).alias("n_inner"))
        )
        if not observation.get["n_inner"]:
            return nodes.select("node", coalesce("low", "node").alias("root"))

        root_stats = nodes.selectExpr(
            "node AS root", "coalesce(low, node) AS root_low", KEY_COUNT_COLUMN
        )
        joined = join_salted(join_salted(edges, nodes, ["node"]), root_stats, ["root"])
        source = when(col("root") == col("low"), col("node")).otherwise(col("low"))
        edges = joined.select(
            greatest(source, "root_low").alias("node"),
            least(source, "root_low").alias("root"),
        )


def _reduce_to_star_edges(batches: Batches) -> Batches:
    """Map each node to the smallest node reachable through this partition's edges."""
    edges = np.concatenate(
        [np.zeros((0, 2), np.int64), *(b.to_tensor() for b in batches)]
    )
    nodes, indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(indices):
        np.minimum.at(roots, indices.max(axis=1), indices.min(axis=1))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        indices = roots[indices]
        indices = indices[indices[:, 0] != indices[:, 1]]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def assign_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the :func:`deduplicate_by_digest` rows with duplicates or edges, adding ``leader``.

    ``leader`` is the component's representative: its minimum ``first`` value.
    """
    nodes_with_roots, _ = store(
        nodes.select("node", "digest", "first", KEY_COUNT_COLUMN)
        .join(connected_components(edges), "node", "left")
        .filter(col("root").isNotNull() | (col(KEY_COUNT_COLUMN) > 1))
        .withColumn("root", coalesce("root", "node"))
    )
    representatives = nodes_with_roots.groupBy("root").agg(
        F.min("first").alias("leader"), count("*").alias(KEY_COUNT_COLUMN)
    )
    return checkpoint_lookup(representatives, "root").attach(nodes_with_roots)
