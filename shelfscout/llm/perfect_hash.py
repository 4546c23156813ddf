"""A minimal perfect hash function that maps n known keys to the indices 0 to n - 1, using about 5 bits per key.

Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed into a smaller
array at the next level. A key's index is the number of set bits before its own (Limasset et al., 2017). A lookup
probes 1.6 levels on average, regardless of n.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np

from shelfscout.llm.arrays import lengths_to_offsets, mix64

_POSITIONS_PER_KEY = 2
_MAX_LEVELS = 200


@dataclass(frozen=True)
class PerfectHash:
    """Keys are rows of two 64-bit hashes. ``ranks`` counts the set bits before each word of ``bits``."""

    level_sizes: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct.")
            size = 64 * ceil(_POSITIONS_PER_KEY * len(keys) / 64)
            positions = _positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        ranks = lengths_to_offsets(np.bitwise_count(bits)).astype(np.uint32)
        return cls(np.array([len(level) for level in levels], np.int64), bits, ranks)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. An unknown key maps to -1 or to a known key's index (a false positive)."""
        indices = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            word_idx, bit_offset = np.divmod(
                start + _positions(keys[unresolved], level, size), 64
            )
            bit_mask = np.uint64(1) << bit_offset.astype(np.uint64)
            is_set = self.bits[word_idx] & bit_mask != 0
            ranks = self.ranks[word_idx] + np.bitwise_count(
                self.bits[word_idx] & (bit_mask - np.uint64(1))
            )
            indices[unresolved[is_set]] = ranks[is_set]
            unresolved = unresolved[~is_set]
            if not len(unresolved):
                break
        return indices


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level))) % np.uint64(size)
    ).view(np.int64)
