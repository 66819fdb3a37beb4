"""Connected components of a near-duplicate graph.

Each task first reduces the edges it finds to a spanning forest. The forests are then merged with
the connect, shortcut and alter steps of Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
Connected Components" (2019), in O(log^2 n) iterations that never increase the edge count.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import join_lookups
from halfstar.sources.scratch import materialize, release

# There are far fewer edges than documents, so the partition count is based on the edge count.
EDGES_PER_TASK = 2_000_000


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the `src`-`dst` edges to one from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def merge_roots(
    root: np.ndarray, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return each node's root after merging in an adjacency matrix, without listing all its edges.

    Each iteration follows one edge per row and per column that still connects different roots.
    """
    while (unmerged := adjacency & (root[rows, None] != root[columns])).any():
        row_mask = unmerged.any(axis=1)
        column_mask = unmerged.any(axis=0)
        src = np.append(rows[row_mask], rows[unmerged.argmax(axis=0)[column_mask]])
        dst = np.append(
            columns[unmerged.argmax(axis=1)[row_mask]], columns[column_mask]
        )
        root_map, (old_roots, new_roots) = np.arange(len(root)), build_spanning_forest(
            root[src], root[dst]
        )
        root_map[old_roots] = new_roots
        root = root_map[root]
    return root


def _distinct_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return df.where(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `node` and `root`, the minimum node of its component, for every non-root node.

    `input_edges` has columns `a` and `b`. Self-loops, duplicates and edges with a null endpoint are
    ignored. Adjacency lists are never collected: neighbours are aggregated, or joined with hot keys
    spread across partitions to avoid skew.
    """
    edges = materialize(
        _distinct_edges(input_edges, F.col("a"), F.col("b"), F.lit(True))
    )
    parallelism = input_edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, edges.count() // EDGES_PER_TASK)
    while not edges.where("moved").isEmpty():
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        parents = materialize(parents.coalesce(n_partitions))
        lookups = {
            endpoint: parents.toDF(endpoint, f"{endpoint}_parent")
            for endpoint in ("high", "low")
        }
        is_parent_edge = F.col("low") == F.col("high_parent")
        next_edges = _distinct_edges(
            join_lookups(edges, lookups),
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent")),
            F.coalesce("low_parent", "low"),
            ~is_parent_edge | F.col("low_parent").isNotNull(),
        )
        next_edges = materialize(next_edges.coalesce(n_partitions))
        release(edges, parents)
        edges = next_edges
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the component's minimum `first_id`, to a table with one row per `node`."""
    with_roots = join_lookups(nodes, {"node": connected_components(edges)})
    with_roots = materialize(with_roots.withColumn("root", F.coalesce("root", "node")))
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("least"), F.count("*").alias("n")
    )
    joined = join_lookups(
        with_roots, {"root": materialize(components.where("n > 1").drop("n"))}
    )
    return joined.select(
        *nodes.columns, F.coalesce("least", "first_id").alias("component_id")
    )
