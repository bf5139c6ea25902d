"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter, and the number of edges
never grows. Between iterations, each task also applies path compression to its own partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from apptally.operators.skew import detect_hot_keys, skew_aware_join
from apptally.scratch import checkpoint, checkpoint_with_metrics

# Approximate number of edges that a task buffers for each round of path compression.
LINKS_AT_ONCE = 500_000


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node id in its component.

    `pairs` has two columns of non-null node ids. Direction, duplicates and self-loops are ignored.
    """
    edges, metrics = checkpoint_with_metrics(
        pairs.toDF("node", "other").distinct(), size=count("*")
    )
    num_partitions = metrics["size"] // LINKS_AT_ONCE + 1
    while True:
        edges = checkpoint(
            edges.coalesce(num_partitions).mapInArrow(_compress_paths, edges.schema)
        )
        if _has_converged(edges):
            return edges.withColumnRenamed("other", "root")
        edges = _run_large_small_star(edges).distinct()


def _compute_local_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Connect each node directly to the minimum node reachable through the edges in `batches`."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch([nodes[is_leaf], nodes[roots[is_leaf]]], schema=edges.schema)


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_AT_ONCE:
            yield _compute_local_stars(buffer)
            buffer = []
    if buffer:
        yield _compute_local_stars(buffer)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node is either the root of a star or one of its leaves."""
    has_smaller_neighbor = F.min("other") < col("node")
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller_neighbor & (count("*") > 1)).alias("open"))
    )
    return nodes.filter("open").isEmpty()


def _with_min_neighbor(edges: DataFrame, is_hot_key: Column) -> DataFrame:
    """Add `least`, the minimum of each `node` and its neighbors in `other`."""
    min_neighbors = edges.groupBy("node").agg(
        least("node", F.min("other")).alias("least")
    )
    return skew_aware_join(edges, min_neighbors, ["node"], "inner", is_hot_key)


def _run_large_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors, then its smaller ones, to its minimum neighbor."""
    symmetric_edges = _symmetrize_edges(edges)
    is_hot_key = detect_hot_keys(symmetric_edges, "node")
    large_star = _with_min_neighbor(symmetric_edges, is_hot_key).filter(
        col("other") > col("node")
    )
    small_star = _with_min_neighbor(
        large_star.select("other", "least").toDF("node", "other"), is_hot_key
    )
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return small_star.select(source_node, "least").toDF("node", "other")
