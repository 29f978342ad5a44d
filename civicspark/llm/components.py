"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from civicspark.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given edges with ``root < node``.

    The minimum node itself has no output row. The iteration count is logarithmic in the longest
    path, and the edge count never grows. High-degree nodes only go through aggregations and joins,
    so Spark can split skewed keys across tasks.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(materialize(_large_star_step(edges))))
    return edges


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-root nodes and their roots (component minimums) for a task-local edge list."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = roots != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[roots[non_root_mask]]


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_roots, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_root_per_node(edges), "node")
    return joined.select(new_node.alias("node"), col("least").alias("root")).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    # Group by the inverted key so the join gets its own shuffle, where Spark can split skewed keys.
    grouped = edges.groupBy(bitwise_not("node").alias("flipped"))
    min_roots = grouped.agg(F.min("root").alias("least"))
    return min_roots.select(bitwise_not("flipped").alias("node"), "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""

    def endpoint_struct(name: str) -> Column:
        return struct(col(name).alias("end"), lit(name == "node").alias("has_root"))

    endpoints = edges.select(
        inline(array(endpoint_struct("node"), endpoint_struct("root")))
    )
    not_converged = F.max("has_root") & (count("*") > 1)
    return (
        not endpoints.groupBy("end")
        .agg(not_converged.alias("tangled"))
        .filter("tangled")
        .count()
    )
