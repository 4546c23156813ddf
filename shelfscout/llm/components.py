"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.bounded import get_hot_key_rows
from shelfscout.operators.skew import lookup_join
from shelfscout.workspace import materialize, materialize_with_total


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the edge list (node, other). A component's smallest node is its root.

    Each iteration attaches every node to its smallest neighbour and contracts the resulting trees, converging in
    O(log n) iterations. Once the remaining edges fit in one task, that task contracts them in a single step.
    """
    root_mappings = []
    while True:
        oriented = links.where("node != other").selectExpr(
            "greatest(node, other) node", "least(node, other) other"
        )
        links, num_links = materialize_with_total(oriented.distinct(), F.lit(1))
        if num_links <= get_hot_key_rows(links.sparkSession):
            break
        root_mappings.append(
            _compress_paths(links.groupBy("node").agg(F.min("other").alias("root")))
        )
        links = replace_by_root(
            materialize(replace_by_root(links, "node", root_mappings[-1])),
            "other",
            root_mappings[-1],
        )
    roots = (
        links.withColumn("task", F.lit(0))
        .groupBy("task")
        .applyInArrow(_contract, "node bigint, root bigint")
    )
    for mapping in reversed(root_mappings):
        roots = materialize(replace_by_root(mapping, "root", roots).unionByName(roots))
    return roots


def replace_by_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one. The join key may be skewed."""
    root_lookup = roots.select(
        F.col("node").alias(column), F.col("root").alias("found_root")
    )
    joined = lookup_join(df, root_lookup, column, "left")
    return joined.withColumn(column, F.coalesce("found_root", column)).select(
        *df.columns
    )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (``left``, ``right``) pair and return every node's new root, the smallest node in its component."""
    roots = roots.copy()
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Map every node in a forest to the root of its tree by pointer jumping until convergence."""
    parents, num_changed = materialize(parents), 1
    while num_changed:
        updated = replace_by_root(
            parents.withColumn("before", F.col("root")), "root", parents
        )
        updated, num_changed = materialize_with_total(
            updated, F.expr("int(root != before)")
        )
        parents = updated.drop("before")
    return parents


def _contract(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([links["node"], links["other"]]), return_inverse=True
    )
    roots = nodes[merge_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})
