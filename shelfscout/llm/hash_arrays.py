"""A lookup table from 64-bit hashes to count vectors, stored as sorted arrays in a memory-mapped file.

The high bits of sorted hashes are implied by their position. A small ``directory`` holds the start offset of each
prefix, so only the remainder bits are stored. Most n-grams share a few count vectors, so these are
dictionary-encoded. Each entry takes just over five bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfscout.llm.arrays import lengths_to_offsets, hash_sequences
from shelfscout.llm.shard_files import map_arrays, write_arrays

_ENTRIES_PER_SLOT = 32


@dataclass(frozen=True)
class HashArray:
    """An immutable mapping from hashes to dictionary-encoded count vectors.

    ``layout`` holds the first hash, the slot shift, the number of dropped low bits and the number of count fields.
    ``counts`` is a flattened matrix with one row per field. Code 0 is the zero vector returned for missing hashes.
    """

    layout: np.ndarray
    directory: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, counts: np.ndarray, whole_hashes: bool = False
    ) -> HashArray:
        """Build a table that maps sorted, distinct ``hashes`` to the columns of ``counts``.

        By default, only the 32 bits after the directory prefix are stored, giving a few false positives per billion
        lookups. Set ``whole_hashes`` to store all bits.
        """
        offsets = hashes - hashes[:1]
        slot_bits = (len(hashes) // _ENTRIES_PER_SLOT).bit_length()
        slot_shift = max(
            int(offsets.max(initial=0)).bit_length() - max(slot_bits, 1), 0
        )
        dropped_bits = 0 if whole_hashes else max(slot_shift - 32, 0)
        directory = lengths_to_offsets(
            np.bincount((offsets >> slot_shift).view(np.int64))
        ).astype(np.uint32)
        remainders = (offsets >> dropped_bits).astype(
            np.uint64 if whole_hashes else np.uint32
        )

        encoded = pa.array(hash_sequences(counts.view(np.uint64))).dictionary_encode()
        codes = np.asarray(encoded.indices) + 1
        distinct_indices = np.zeros(len(encoded.dictionary), np.int64)
        distinct_indices[codes - 1] = np.arange(len(codes))
        distinct = np.pad(
            counts[:, distinct_indices].astype(np.int64), ((0, 0), (1, 0))
        )
        layout = np.array(
            [hashes[0] if len(hashes) else 0, slot_shift, dropped_bits, len(counts)],
            np.uint64,
        )
        return cls(
            layout,
            directory,
            remainders,
            codes.astype(np.min_scalar_type(len(distinct_indices))),
            distinct.ravel(),
        )

    @classmethod
    def open(cls, path: str) -> HashArray:
        return cls(**map_arrays(path))

    def write(self, path: str) -> None:
        write_arrays(path, vars(self))

    @property
    def distinct_counts(self) -> np.ndarray:
        """The distinct count vectors, with one column per dictionary code."""
        return self.counts.reshape(int(self.layout[-1]), -1)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return one column of counts per hash, using binary search within its directory slot."""
        first_hash, slot_shift, dropped_bits, _ = self.layout
        offsets = hashes - first_hash
        slots = np.minimum(offsets >> slot_shift, len(self.directory)).view(np.int64)
        targets = (offsets >> dropped_bits).astype(self.remainders.dtype)
        positions = self.directory.take(slots, mode="clip").astype(np.int64)
        lengths = self.directory.take(slots + 1, mode="clip") - positions
        codes = np.zeros(len(hashes), np.int64)
        if max_length := int(lengths.max(initial=0)):
            for _ in range((max_length - 1).bit_length()):
                steps = lengths >> 1
                lengths -= steps
                steps *= self.remainders.take(positions + steps, mode="clip") <= targets
                positions += steps
            is_found = (lengths > 0) & (
                self.remainders.take(positions, mode="clip") == targets
            )
            codes += self.codes.take(positions, mode="clip") * is_found
        return self.distinct_counts.take(codes, axis=1)
