"""K-means primitives for the vectors in a single task. Their partial aggregates can be summed across a table's blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pandas.util import hash_array

from shelfscout.matrices import (
    SparseMatrix,
    distinct_rows,
    chunk_slices,
    squared_row_norms,
)

# Clusters used for search need to be compact, not fully converged.
LAYOUT_TOLERANCE = 0.05

_SCORES_PER_CHUNK = 1 << 17


def distance_chunks(
    vectors: np.ndarray, points: np.ndarray, precision: type = np.float64
) -> Iterator[np.ndarray]:
    """Yield the squared distances from each chunk of vectors to all points, minus each vector's squared norm."""
    coefficients = np.vstack(
        [-2 * points.T, squared_row_norms(points)], dtype=precision
    )
    augmented = np.hstack([vectors, np.ones((len(vectors), 1))], dtype=precision)
    return (
        augmented[chunk] @ coefficients
        for chunk in chunk_slices(
            max(len(vectors), 1), _SCORES_PER_CHUNK // len(points) + 64
        )
    )


def nearest_points(
    vectors: np.ndarray, points: np.ndarray, precision: type = np.float64
) -> np.ndarray:
    """Return the index of the nearest point for each vector."""
    return np.concatenate(
        [chunk.argmin(axis=1) for chunk in distance_chunks(vectors, points, precision)]
    )


def min_squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return each vector's squared distance to its nearest point."""
    return squared_row_norms(vectors - points[nearest_points(vectors, points)])


def cluster_totals(
    vectors: np.ndarray, points: np.ndarray, precision: type = np.float64
) -> np.ndarray:
    """Assign vectors to their nearest point and return each cluster's count, sum of squared distances and vector sum."""
    labels = nearest_points(vectors, points, precision)
    ones = np.ones(len(vectors))
    membership = SparseMatrix(
        labels, np.arange(len(vectors)), ones, (len(points), len(vectors))
    )
    return membership @ np.column_stack(
        [ones, squared_row_norms(vectors - points[labels]), vectors]
    )


def cluster_means(totals: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster. Empty clusters keep their current point."""
    sizes = totals[..., :1]
    return np.where(sizes > 0, totals[..., 2:] / np.maximum(sizes, 1), points)


def lots(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Hash each vector to a pseudo-random sampling key that depends only on its elements and the seed."""
    multipliers = np.random.default_rng(seed).integers(
        0, 2**64, vectors.shape[1], np.uint64
    ) | np.uint64(1)
    element_hashes = hash_array((vectors.astype(np.float64) + 0.0).ravel()).reshape(
        vectors.shape
    )
    return (element_hashes @ multipliers) / 2.0**64


def refine_centroids(
    points: np.ndarray,
    compute_totals: Callable[[np.ndarray], np.ndarray],
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until the relative improvement in the sum of squared distances is at most ``tolerance``.

    Returns the final centroids and their ``cluster_totals``. ``compute_totals`` may be local or distributed.
    """
    cost = np.inf
    while True:
        totals = compute_totals(points)
        cost, previous_cost = totals[..., 1].sum(), cost
        if cost >= (1 - tolerance) * previous_cost:
            return points, totals
        points = cluster_means(totals, points)


def k_means(vectors: np.ndarray, count: int, seed: int, tolerance: float) -> np.ndarray:
    """Fit up to ``count`` centroids to the vectors in a single task."""
    distinct, _ = distinct_rows(vectors)
    return refine_centroids(
        distinct[np.argsort(lots(distinct, seed))[:count]],
        partial(cluster_totals, vectors),
        tolerance,
    )[0]
