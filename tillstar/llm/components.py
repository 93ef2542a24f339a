"""Distributed connected components over a DataFrame of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from tillstar.llm.documents import store
from tillstar.operators.joins import lookup

EDGE_SCHEMA = "node long, root long"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    Each input edge points from a ``node`` to a smaller ``root``. Every iteration applies pointer jumping, which halves
    long paths, and then contracts edges within each partition. No task needs all the edges into a single root.
    """
    edges_df = store(_contract_edges(edges_df))
    while not _is_star_forest(edges_df):
        parents_df = edges_df.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("parent")
        )
        jumped_df = lookup(edges_df, "node", parents_df, "root").select(
            "node", coalesce("parent", "root").alias("root")
        )
        edges_df = store(_contract_edges(jumped_df))
    return edges_df


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce node pairs to a minimal equivalent edge set, from each node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[parents[has_parent]]}
    )


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A node's edges can span batches, so carry the last edge over to the next batch.
        nodes = roots = np.empty(0, np.int64)
        for batch in batches:
            nodes = np.append(nodes[-1:], batch["node"])
            roots = np.append(roots[-1:], batch["root"])
            star_edges = to_star_edges(nodes, roots)
            nodes = star_edges["node"].to_numpy()
            roots = star_edges["root"].to_numpy()
            yield star_edges[:-1]
        yield to_star_edges(nodes[-1:], roots[-1:])

    return (
        edges_df.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract_partition, EDGE_SCHEMA)
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root has an outgoing edge."""
    endpoints_df = edges_df.select("node", lit(True).alias("leaves")).union(
        edges_df.select("root", lit(False))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        bool_or("leaves").alias("leaves"), count("*").alias("links")
    )
    return degrees_df.filter(col("leaves") & (col("links") > 1)).isEmpty()
