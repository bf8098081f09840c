"""Distributed connected components for graphs that are too large for one machine.

Edges have the columns ``node`` and ``other``. Alternating large-star and small-star steps (Kiveris
et al., 2014) turn each component into a star rooted at its minimum node. Even a long chain
converges in a logarithmic number of steps, and no step increases the edge count.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, pmod, when, xxhash64

from saleslens import settings
from saleslens.llm.corpus import materialize


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component."""
    oriented_cols = _edge_columns(greatest("node", "other"), least("node", "other"))
    edges_df = materialize(
        edges_df.filter("node != other").select(oriented_cols).distinct(), "links"
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "links")
    return edges_df.withColumnRenamed("other", "root")


def contract_local_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract a task's local edges to one per non-root node, preserving connectivity."""
    node_ids, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    indices = np.arange(len(node_ids))
    roots = indices.copy()
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return node_ids[roots != indices], node_ids[roots[roots != indices]]


def _edge_columns(src: Column, dst: Column) -> list[Column]:
    return [src.alias("node"), dst.alias("other")]


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("other", "node"))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``least``. Salting avoids skew on high-degree nodes."""
    salt = pmod(
        xxhash64("other"), settings.get_shuffle_partitions(edges_df.sparkSession)
    )
    salted_df = edges_df.withColumn("salt", salt)
    partial_min_df = salted_df.groupBy("node", "salt").agg(
        F.min("other").alias("least")
    )
    min_df = partial_min_df.withColumn(
        "least", F.min("least").over(Window.partitionBy("node"))
    )
    return salted_df.join(min_df, ["node", "salt"])


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        col("other") > col("node")
    )
    return larger_df.select(
        _edge_columns(col("other"), least("node", "least"))
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return (
        _with_min_neighbour(edges_df)
        .select(_edge_columns(src, col("least")))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree one."""
    is_internal = (F.min("other") < col("node")) & (count("*") > 1)
    nodes_df = (
        _symmetrize_edges(edges_df).groupBy("node").agg(is_internal.alias("is_inner"))
    )
    return nodes_df.filter("is_inner").count() == 0
