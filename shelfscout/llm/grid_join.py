"""Exact near-duplicate detection for embeddings using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least c are within epsilon = sqrt(2 - 2c) of each other, as are their
projections onto the leading principal axes. When vectors are sorted by cell in a grid of that width, each interval has
a small bounding box. Intervals are joined by recursive splitting, pruning pairs whose boxes are more than epsilon
apart. The upper levels of the recursion run as Spark joins down to block pairs; the rest runs within each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.components import connected_components, merge_roots, replace_by_root
from shelfscout.llm.parcels import bucket_count
from shelfscout.llm.vectors import to_unit_matrix, is_valid_vector, most_common_width
from shelfscout.matrices import list_lengths, to_vectors
from shelfscout.operators.ordering import with_row_number
from shelfscout.operators.skew import lookup_join
from shelfscout.operators.unique import deduplicate_by_key
from shelfscout.workspace import materialize, materialize_with_total

NEAR_COSINE = 0.93

_BRANCHES = 16
_LEAF_ROWS = 256
_BLOCK_PAIRS_PER_TASK = 32
# Added to epsilon so that floating-point error never prunes a true match.
_TOLERANCE = 1e-6


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = NEAR_COSINE,
    axes: int = 8,
    block_rows: int = 2048,
) -> DataFrame:
    """Cluster near-duplicate (vec_id, embedding, label) rows and return (vec_id, n_links, component_id, kept).

    Two vectors are linked if they have the same label and width and their double-precision cosine similarity is at
    least ``min_cosine``. component_id is the smallest vec_id in the connected component, and that vector is kept.
    Links are counted and contracted within each task, never materialized as rows. Exact duplicates are compared once.

    Rows with a null label or a null, empty, zero or non-finite vector have no links. Rows with a null vec_id are
    dropped, and rows sharing a vec_id are deduplicated by keeping the smallest vector. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, not at {min_cosine}.")
    rows = deduplicate_by_key(
        vectors.select(F.col("vec_id").cast("bigint"), "embedding", "label"), "vec_id"
    )
    valid = rows.where(is_valid_vector() & F.col("label").isNotNull()).select(
        "vec_id", F.struct("label", "embedding").alias("content")
    )
    distinct = materialize(
        valid.groupBy("content").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    matches = materialize(
        _link_distinct(
            distinct.select("node", "copies", "content.*"), min_cosine, axes, block_rows
        )
    )

    members = lookup_join(valid, distinct.where("copies > 1"), "content", "left")
    members = materialize(
        members.selectExpr(
            "vec_id", "coalesce(node, vec_id) AS node", "copies - 1 AS to_copies"
        )
    )
    members = lookup_join(
        members,
        matches.groupBy("node").agg(F.sum("links").alias("to_others")),
        "node",
        "left",
    )
    members = replace_by_root(members, "node", connected_components(matches))
    return (
        rows.select("vec_id")
        .join(members, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(to_copies, 0) + coalesce(to_others, 0) AS n_links",
            "coalesce(node, vec_id) AS component_id",
            "coalesce(node, vec_id) = vec_id AS kept",
        )
    )


def principal_axes(vectors: DataFrame, count: int) -> np.ndarray:
    """Return the top ``count`` principal axes (PCA) of the normalized embeddings as orthonormal columns."""
    width = most_common_width(vectors)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.pad(
                to_unit_matrix(batch["embedding"], width),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            sums += augmented.T @ augmented
        entries = np.flatnonzero(np.tril(sums))
        yield pa.record_batch({"entry": entries, "amount": sums.ravel()[entries]})

    partial_sums = vectors.select("embedding").mapInArrow(
        accumulate_moments, "entry bigint, amount double"
    )
    totals = partial_sums.groupBy("entry").sum("amount").toArrow()
    sums = np.zeros((width + 1, width + 1))
    sums.flat[np.asarray(totals[0])] = totals[1]
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
        sums[-1, -1], 1
    )
    return np.linalg.eigh(scatter, "L").eigenvectors[:, ::-1][:, :count]


def grid_blocks(
    vectors: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Split each ``space`` (label, width) into grid-ordered blocks with ``members`` and a bounding box (low, high)."""

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return to_vectors(to_unit_matrix(embeddings, len(axes)) @ axes)

    space = F.struct("label", F.size("embedding").alias("width")).alias("space")
    projected = vectors.select(
        space, "node", "copies", "embedding", project("embedding").alias("point")
    )
    cell = F.transform("point", lambda coordinate: F.floor(coordinate / epsilon))
    ranked = with_row_number(projected, [cell, "node"], "position", ["space"])
    members = F.sort_array(
        F.collect_list(F.struct("position", "node", "copies", "embedding"))
    ).alias("members")
    block = F.expr(f"(position - 1) DIV {block_rows} AS block")
    return ranked.groupBy("space", block).agg(
        members, *_bounding_box("point", "point", axes.shape[1])
    )


def candidate_block_pairs(
    boxes: DataFrame, dimensions: int, epsilon: float
) -> DataFrame:
    """Return (space, first, second) for blocks whose bounding boxes are within ``epsilon``, with first <= second.

    Each level splits only the remaining candidate pairs, so distant intervals of any size are pruned in one comparison.
    """
    last_block = boxes.agg(F.max("block")).first()[0] or 0
    interval_size = 1
    while interval_size * _BRANCHES <= last_block:
        interval_size *= _BRANCHES
    pairs = boxes.where("block = 0").selectExpr(
        "space", "block AS first", "block AS second"
    )
    gaps = [
        F.expr(
            f"greatest(0, first_low[{axis}] - second_high[{axis}], second_low[{axis}] - first_high[{axis}])"
        )
        for axis in range(dimensions)
    ]
    while interval_size:
        intervals = boxes.groupBy("space", F.expr(f"block DIV {interval_size}")).agg(
            *_bounding_box("low", "high", dimensions)
        )
        for side in ("first", "second"):
            children = F.expr(
                f"explode(sequence({side} * {_BRANCHES}, ({side} + 1) * {_BRANCHES} - 1))"
            )
            side_boxes = intervals.toDF("space", side, f"{side}_low", f"{side}_high")
            pairs = pairs.withColumn(side, children).join(side_boxes, ["space", side])
        is_close = sum(gap**2 for gap in gaps) <= epsilon**2
        pairs = pairs.where(F.expr("first <= second") & is_close).select(
            "space", "first", "second"
        )
        interval_size //= _BRANCHES
    return pairs


def candidate_interval_pairs(
    points: np.ndarray,
    first: slice,
    second: slice,
    epsilon: float,
    leaf_rows: int = _LEAF_ROWS,
) -> Iterator[tuple[slice, slice]]:
    """Yield leaf interval pairs covering all point pairs within ``epsilon`` in two equal or disjoint intervals."""
    gaps = np.maximum(
        points[first].min(0) - points[second].max(0),
        points[second].min(0) - points[first].max(0),
    )
    if np.linalg.norm(gaps.clip(min=0)) > epsilon:
        return
    shorter, longer = sorted(
        (first, second), key=lambda interval: interval.stop - interval.start
    )
    if longer.stop - longer.start <= leaf_rows:
        yield first, second
        return
    middle = (longer.start + longer.stop) // 2
    lower = slice(longer.start, middle)
    upper = slice(middle, longer.stop)
    child_pairs = (
        [(lower, lower), (lower, upper), (upper, upper)]
        if first == second
        else [(lower, shorter), (upper, shorter)]
    )
    for pair in child_pairs:
        yield from candidate_interval_pairs(points, *pair, epsilon, leaf_rows)


def _link_distinct(
    vectors: DataFrame, min_cosine: float, num_axes: int, block_rows: int
) -> DataFrame:
    axes = principal_axes(vectors, num_axes)
    epsilon = sqrt(2 - 2 * min_cosine) + _TOLERANCE
    blocks = materialize(grid_blocks(vectors, axes, epsilon, block_rows))
    boxes = materialize(blocks.drop("members"))
    pairs, num_pairs = materialize_with_total(
        candidate_block_pairs(boxes, axes.shape[1], epsilon), F.lit(1)
    )
    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("first", "second")))
    )
    num_partitions = bucket_count(
        vectors.sparkSession, num_pairs, _BLOCK_PAIRS_PER_TASK
    )
    return (
        pair_blocks.join(blocks.select("space", "block", "members"), ["space", "block"])
        .repartition(num_partitions, *pairs.columns)
        .groupBy(*pairs.columns)
        .applyInArrow(
            lambda pair: _link_blocks(pair, axes, min_cosine, epsilon),
            "node bigint, other bigint, links bigint",
        )
    )


def _link_blocks(
    blocks: pa.Table, axes: np.ndarray, min_cosine: float, epsilon: float
) -> pa.Table:
    """Match vectors within one block or between two. Return each matched node's local root and link count."""
    sizes = list_lengths(blocks["members"])
    members = blocks["members"].combine_chunks().flatten()
    nodes, copies = (np.asarray(members.field(name)) for name in ("node", "copies"))
    embeddings = members.field("embedding")
    unit_vectors = to_unit_matrix(embeddings, len(embeddings[0]))
    points = np.asfortranarray(
        unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]]
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    block_slices = slice(0, sizes[0]), slice(len(nodes) - sizes[-1], len(nodes))
    for first, second in candidate_interval_pairs(points, *block_slices, epsilon):
        is_link = unit_vectors[first] @ unit_vectors[second].T >= min_cosine
        if is_link.any():
            left, right = np.nonzero(
                np.triu(is_link, 1) if first == second else is_link
            )
            left = left + first.start
            right = right + second.start
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = merge_roots(roots, left, right)
    return pa.table(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _bounding_box(low: str, high: str, dimensions: int) -> list[Column]:
    return [
        F.array(*(F.min(F.col(low)[axis]) for axis in range(dimensions))).alias("low"),
        F.array(*(F.max(F.col(high)[axis]) for axis in range(dimensions))).alias(
            "high"
        ),
    ]
