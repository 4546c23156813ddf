"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for unit vectors (Andoni et al., 2015).

Each hash function rotates a vector and returns the nearest signed axis. The rotation is three rounds of random sign
flips and a fast Hadamard transform. A bucket ID concatenates several hashes; the last may use only a subset of axes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_TRANSFORMS_PER_ROTATION = 3


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    size, count = columns.shape
    current = columns * size**-0.5
    scratch = np.empty((size, count), columns.dtype)
    for _ in range(size.bit_length() - 1):
        np.add(current[0::2], current[1::2], out=scratch[: size // 2])
        np.subtract(current[0::2], current[1::2], out=scratch[size // 2 :])
        current, scratch = scratch, current
    return current


@dataclass(frozen=True)
class CrossPolytopes:
    """A set of ``tables`` LSH tables with ``2 ** bits`` buckets each. Bucket IDs are unique across tables."""

    width: int
    tables: int
    bits: int
    seed: int = 0

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket ID in every table."""
        buckets = np.tile(np.arange(self.tables), (len(unit_vectors), 1))
        for table in range(self.tables):
            for scores in self._nearness(unit_vectors, table):
                buckets[:, table] = buckets[:, table] * scores.shape[1] + scores.argmax(
                    axis=1
                )
        return buckets

    def probes(self, unit_vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` buckets per table most likely to contain each vector's neighbours, best first.

        The cost of an axis is its squared gap to the top-scoring axis. A bucket's cost is the sum over its hashes.
        """
        probes = []
        for table in range(self.tables):
            buckets = np.full((len(unit_vectors), 1), table)
            costs = np.zeros((len(unit_vectors), 1), np.float32)
            for scores in self._nearness(unit_vectors, table):
                axes = np.argsort(-scores, axis=1, kind="stable")[:, :count]
                gaps = scores.max(axis=1, keepdims=True) - np.take_along_axis(
                    scores, axes, axis=1
                )
                # Prune candidates: the pair (i-th best bucket, j-th best axis) is dominated by i * j - 1 others.
                ranks = np.outer(
                    np.arange(buckets.shape[1]) + 1, np.arange(axes.shape[1]) + 1
                )
                bucket_indices, axis_indices = np.nonzero(ranks <= count)
                buckets = (
                    buckets[:, bucket_indices] * scores.shape[1] + axes[:, axis_indices]
                )
                costs = costs[:, bucket_indices] + gaps[:, axis_indices] ** 2
                best = np.argsort(costs, axis=1, kind="stable")[:, :count]
                buckets = np.take_along_axis(buckets, best, axis=1)
                costs = np.take_along_axis(costs, best, axis=1)
            probes.append(buckets)
        return np.stack(probes, axis=1)

    def _nearness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the rotated vectors' projections onto the signed axes for each hash function in a table."""
        size = 1 << (self.width - 1).bit_length()
        remaining_bits = self.bits
        padded = np.zeros((size, len(unit_vectors)), np.float32)
        padded[: self.width] = unit_vectors.T
        rng = np.random.default_rng([self.seed, table])
        while remaining_bits:
            rotated = padded
            hash_bits = min(remaining_bits, size.bit_length())
            for signs in rng.choice(
                np.float32([-1, 1]), (_TRANSFORMS_PER_ROTATION, size, 1)
            ):
                rotated = hadamard(rotated * signs)
            projections = rotated[: 1 << (hash_bits - 1)].T
            yield np.hstack([projections, -projections])
            remaining_bits -= hash_bits
