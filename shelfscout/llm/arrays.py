"""Hashing and grouping of numpy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """64-bit numbers mapped one to one onto hashes, in which every bit depends on all bits of the number."""
    hashes = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_sequences(places: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per sequence, given the hashes at their first place, their second place and so on."""
    first, *others = places
    combined = first.copy()
    for hashes in others:
        combined *= GOLDEN_GAMMA
        combined += hashes
    return mix64(combined)


def hash_range_partition(hashes: np.ndarray, shares: int) -> np.ndarray:
    """In which of so many equal ranges each hash lies. Sorted hashes give sorted shares."""
    return (((hashes >> np.uint64(32)) * np.uint64(shares)) >> np.uint64(32)).view(
        np.int64
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the end of the last."""
    is_bound = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_bound[1:-1])
    return np.flatnonzero(is_bound)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start, followed by the end of the last."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes in order, and the place that each had. Equal ones keep their order.

    A plain sort is several times faster than an argsort, so each place travels in its hash's low bits. Hashes that
    differ only there are rare, and are put right afterwards.
    """
    low_bits = hashes.dtype.type((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~low_bits
    packed |= np.arange(len(hashes), dtype=hashes.dtype)
    packed.sort()
    packed &= low_bits
    places = packed.view(np.int64)
    hashes = hashes.take(places)
    if (hashes[1:] < hashes[:-1]).any():
        mended = np.argsort(hashes, kind="stable")
        return hashes[mended], places[mended]
    return hashes, places


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and which of them each of the given ones is."""
    hashes, places = sort_hashes(hashes)
    bounds = run_bounds(hashes)
    numbers = np.empty_like(places)
    numbers[places] = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
    return hashes[bounds[:-1]], numbers


def sum_by_key(
    keys: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, one record that has each, and their sums for every row of ``amounts``."""
    keys, order = sort_hashes(keys)
    bounds = run_bounds(keys)
    totals = np.zeros((len(amounts), len(keys) + 1), amounts.dtype)
    np.cumsum(amounts.take(order, axis=1), axis=1, out=totals[:, 1:])
    return keys[bounds[:-1]], order[bounds[:-1]], np.diff(totals.take(bounds, axis=1))


def bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of a string or binary column, and where each lies in them. Null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int64, copy=False)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
