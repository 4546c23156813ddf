"""Partition the vector space into cells so that a query only scans nearby products."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.bounded import get_task_bytes
from shelfscout.matrices import (
    select_float_dtype,
    squared_row_norms,
    to_lists,
    to_matrix,
    to_vectors,
)
from shelfscout.operators import clustering
from shelfscout.operators.stored_vectors import StoredVectors

logger = logging.getLogger(__name__)

# After this many iterations with empty cells, they are dropped instead of reseeded.
_MAX_FILL_PASSES = 10

# Single precision cannot rank anchors whose squared distance is below this fraction of their squared norm.
_CLOSE_ANCHOR_THRESHOLD = 1e-4


@dataclass(frozen=True)
class Cells:
    """Voronoi cells: each vector belongs to its nearest anchor. ``centres`` and ``sizes`` describe each cell's members."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.anchors)

    @property
    def width(self) -> int:
        return self.anchors.shape[1]

    def assign(self, vectors: StoredVectors) -> DataFrame:
        """Return (product_id, embedding) with each vector's ``cell`` and squared ``distance`` to that cell's centroid."""
        anchors, centroids = self.anchors, self.centres

        def assign_cells(matrix: np.ndarray) -> dict:
            cell_ids = clustering.nearest_points(matrix, anchors).astype(np.int32)
            return {
                "embedding": to_vectors(matrix),
                "cell": cell_ids,
                "distance": squared_row_norms(matrix - centroids[cell_ids]),
            }

        return vectors.select(
            assign_cells,
            f"embedding {vectors.embedding_type}, cell int, distance double",
        )

    def route(
        self, queries: DataFrame, probes: int, min_candidates: int = 0
    ) -> DataFrame:
        """Add ``groups``, the cells each query probes (nearest first), and ``candidates``, their total product count.

        A query probes its ``probes`` nearest cells, then further cells until it reaches ``min_candidates``
        products. Empty cells count as probes but are not listed.
        """
        if probes < 1:
            raise ValueError(f"A query searches at least one cell, not {probes}.")
        if len(self) == 0:
            return queries.selectExpr(
                "*", "CAST(array() AS array<int>) AS groups", "0L AS candidates"
            )
        anchors = self.anchors
        sizes = self.sizes
        width = self.width
        worst_case_probes = (
            np.searchsorted(np.cumsum(np.sort(sizes)), min_candidates) + 1
        )
        max_probes = min(max(probes, int(worst_case_probes)), len(self))
        has_close_anchors = (
            squared_row_norms(np.diff(anchors, axis=0))
            < _CLOSE_ANCHOR_THRESHOLD * squared_row_norms(anchors[1:])
        ).any()

        @F.arrow_udf("groups array<int>, candidates bigint")
        def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
            matrix = to_matrix(embeddings, width)
            precision = (
                np.float64
                if has_close_anchors
                else select_float_dtype(
                    squared_row_norms(matrix), squared_row_norms(anchors)
                )
            )
            chunks = clustering.distance_chunks(matrix, anchors, precision)
            cell_ids = np.concatenate(
                [_argsort_smallest(chunk, max_probes) for chunk in chunks]
            )
            cell_sizes = sizes[cell_ids]
            is_selected = (np.arange(max_probes) < probes) | (
                np.cumsum(cell_sizes, axis=1) - cell_sizes < min_candidates
            )
            is_probed = is_selected & (cell_sizes > 0)
            groups = to_lists(cell_ids[is_probed], is_probed.sum(axis=1))
            return pa.StructArray.from_arrays(
                [groups, (cell_sizes * is_probed).sum(axis=1)], ["groups", "candidates"]
            )

        routed = queries.withColumn(
            "route", find_nearest_cells.asNondeterministic()("embedding")
        )
        return routed.select(*queries.columns, "route.*")

    def counting(self, assigned: DataFrame) -> Cells:
        """Return a copy with the per-cell row counts of ``assigned`` added to ``sizes``."""
        counts = assigned.groupBy("cell").count().toArrow()
        sizes = self.sizes.copy()
        sizes[np.asarray(counts["cell"])] += np.asarray(counts["count"])
        return replace(self, sizes=sizes)

    def per_district(self, spark: SparkSession) -> int:
        """Return the number of neighbouring cells per tile, targeting half a task's memory and enough tiles for all cores."""
        tiles_for_memory = 2 * self.sizes.sum() * 8 * self.width / get_task_bytes(spark)
        return max(
            int(
                len(self)
                / max(tiles_for_memory, 2 * spark.sparkContext.defaultParallelism)
            ),
            1,
        )


def train_cells(
    vectors: StoredVectors,
    count: int | None = None,
    seed: int = 0,
    tolerance: float = 0.003,
    max_iterations: int = 200,
) -> Cells:
    """Cluster N vectors into ``count`` compact cells with k-means. ``count`` defaults to 2 * sqrt(N).

    Anchors are initialized from a random sample of distinct vectors. No cell is empty; fewer are returned only if too
    few vectors are distinguishable. Each iteration scans all rows. Training stops when reassigning every vector to its
    nearest centroid would reduce the sum of squared distances by a fraction of at most ``tolerance``, or after
    ``max_iterations``.
    """
    count = math.ceil(2 * math.sqrt(len(vectors))) if count is None else count
    if len(vectors) == 0:
        return Cells(
            np.zeros((0, vectors.width)),
            np.zeros((0, vectors.width)),
            np.zeros(0, dtype=np.int64),
        )
    if count < 1:
        raise ValueError(f"Vectors need at least one cell, not {count}.")
    anchors = vectors.lowest(count, partial(clustering.lots, seed=seed))

    cells = None
    previous_cost = math.inf
    iterations = 0
    reseed_attempts = 0
    while cells is None or iterations < max_iterations:
        totals = vectors.sum(
            partial(clustering.cluster_totals, points=anchors),
            (len(anchors), vectors.width + 2),
        )
        iterations += 1
        sizes = totals[:, 0].astype(np.int64)
        cost = totals[:, 1].sum()
        if cells is not None and previous_cost - cost <= tolerance * previous_cost:
            break
        centroids = clustering.cluster_means(totals, anchors)
        if sizes.all():
            cells = Cells(anchors, centroids, sizes)
            previous_cost = cost - sizes @ squared_row_norms(centroids - anchors)
            anchors = centroids
        else:
            cells = None
            reseed_attempts = reseed_attempts + 1
            anchors = centroids[sizes > 0]
            if reseed_attempts < _MAX_FILL_PASSES:
                anchors = np.vstack(
                    [
                        anchors,
                        _farthest_from_anchors(
                            vectors, anchors, len(centroids) - len(anchors)
                        ),
                    ]
                )
    logger.info(
        "Grouped %d vectors into %d cells in %d passes",
        len(vectors),
        len(cells),
        iterations,
    )
    return cells


def random_cells(width: int, count: int, seed: int = 0) -> Cells:
    """Create cells around random directions. They are data-independent, so they never need refitting.

    The anchors are the signed axes of random rotations, as in cross-polytope hashing (Andoni et al., 2015).
    """
    rng = np.random.default_rng(seed)
    rotations = [
        np.linalg.qr(rng.normal(size=(width, width))).Q
        for _ in range(math.ceil(count / (2 * width)))
    ]
    anchors = np.concatenate(
        [axes for rotation in rotations for axes in (rotation, -rotation)]
    )[:count]
    return Cells(anchors, anchors, np.zeros(count, dtype=np.int64))


def _farthest_from_anchors(
    vectors: StoredVectors, anchors: np.ndarray, count: int
) -> np.ndarray:
    return vectors.lowest(
        count, lambda matrix: -clustering.min_squared_distances(matrix, anchors)
    )


def _argsort_smallest(scores: np.ndarray, count: int) -> np.ndarray:
    indices = np.argpartition(scores, count - 1, axis=1)[:, :count]
    order = np.argsort(np.take_along_axis(scores, indices, axis=1), axis=1)
    return np.take_along_axis(indices, order, axis=1).astype(np.int32)
