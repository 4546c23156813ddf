"""Cluster queries by direction into bundles to prune most products from an exact distance search.

By the triangle inequality, the angle between a query and a product is at least the product's angle to the bundle's
axis (centroid) minus the query's. With products sorted by angle to that axis, each query only needs to scan a prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfscout.matrices import (
    chunk_slices,
    squared_row_norms,
    rows_by_value,
    unit_rows,
)
from shelfscout.operators import clustering

# Below this count, queries are too far apart to benefit from bundling.
MIN_QUERIES = 2048

_BUNDLE_QUERIES = 128
_FIT_SAMPLES_PER_BUNDLE = 32
_BUNDLES_PER_BATCH = 32
_FIRST_RUN = 256

# Cosines are quantized to one byte for sorting. The margins far exceed any rounding error, so no true hit is pruned.
_LEVELS = 127
_LEVEL_MARGIN = 0.05
_LIMIT_MARGIN = 1e-9


class QueryBundles:
    """A task's non-zero ``queries``, clustered by direction. Poor clustering affects speed but not correctness."""

    def __init__(self, queries: np.ndarray):
        self.squares = squared_row_norms(queries)
        nonzero = np.flatnonzero(self.squares > 0)
        directions = unit_rows(queries[nonzero])
        sample = directions[:: _BUNDLE_QUERIES // _FIT_SAMPLES_PER_BUNDLE]
        count = len(nonzero) // _BUNDLE_QUERIES + 1
        axes = unit_rows(
            clustering.k_means(sample, count, 0, clustering.LAYOUT_TOLERANCE)
        )
        members = dict(
            rows_by_value(clustering.nearest_points(directions, axes, np.float32))
        )
        self.axes = axes[list(members)].astype(np.float32)
        self.members = [
            (nonzero[rows], _angles(directions[rows] @ axes[axis]))
            for axis, rows in members.items()
        ]

    def runs(
        self, products: np.ndarray, limits: np.ndarray, max_run_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, product indices) batches that cover every pair within its query's distance limit.

        ``products`` must be non-zero. ``limits`` are squared distances, and the caller may lower them between batches.
        """
        if not len(products):
            return
        directions = unit_rows(products).astype(np.float32).T
        norms = np.sqrt(squared_row_norms(products))
        norm_range = norms.min(), norms.max()
        for chunk in chunk_slices(len(self.axes), _BUNDLES_PER_BATCH):
            for (indices, angles), levels in zip(
                self.members[chunk], _quantize_cosines(self.axes[chunk] @ directions)
            ):
                order = np.argsort(levels, kind="stable")
                start = _FIRST_RUN
                yield indices, order[:start]
                max_angles = np.minimum(
                    angles + self._widest_angles(indices, limits[indices], norm_range),
                    np.pi,
                )
                max_levels = _quantize_cosines(
                    np.cos(max_angles) - _LEVEL_MARGIN / _LEVELS
                )
                while (
                    start < len(order)
                    and (is_active := max_levels >= levels[order[start]]).any()
                ):
                    end = start + min(start, max_run_size)
                    yield indices[is_active], order[start:end]
                    start = end

    def _widest_angles(
        self, indices: np.ndarray, limits: np.ndarray, norm_range: tuple[float, float]
    ) -> np.ndarray:
        """Return the largest angle per query at which a product with a norm in ``norm_range`` can meet its limit."""
        squared_norms = self.squares[indices]
        slack = (
            squared_norms - limits - _LIMIT_MARGIN * (squared_norms + np.abs(limits))
        )
        norms = np.sqrt(slack.clip(min=0)).clip(*norm_range)
        with np.errstate(all="ignore"):
            return _angles(
                np.nan_to_num(
                    (slack + norms**2) / (2 * np.sqrt(squared_norms) * norms), nan=-1
                )
            )


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _quantize_cosines(cosines: np.ndarray) -> np.ndarray:
    return ((1 - cosines).clip(min=0) * _LEVELS).astype(np.uint8)
