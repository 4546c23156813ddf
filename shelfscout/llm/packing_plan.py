"""Bin packing on a histogram of lengths.

Pieces of equal length are interchangeable, so a plan needs only their counts. Its size and cost depend on the capacity
rather than the corpus size, and it is as good as packing all pieces on a single machine.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A sequence layout, given as ``runs`` of (length, piece count), and the number of ``sequences`` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_packing(counts: np.ndarray) -> list[Pattern]:
    """Return patterns packing ``counts[length]`` pieces per length. The last index of ``counts`` is the capacity."""
    fixed, remaining = reduce_by_dominance(counts)
    return fixed + best_fit_decreasing(remaining)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Return patterns that belong to some optimal packing (Martello and Toth, 1990) and the remaining counts.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of a distinct piece of A.
    Removing pieces only eliminates competing sets, so a dominant set is fixed as many times as the counts allow.
    Lengths without a dominant set are retried until nothing changes.
    """
    counts, fixed, prev_num_fixed = counts.copy(), [], -1
    while prev_num_fixed < len(fixed):
        prev_num_fixed = len(fixed)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                dominant := Counter(_dominant_set(counts, length))
            ):
                num_sequences = min(
                    int(counts[piece_length]) // count
                    for piece_length, count in dominant.items()
                )
                fixed.append(Pattern(tuple(dominant.items()), num_sequences))
                for piece_length, count in dominant.items():
                    counts[piece_length] -= count * num_sequences
    return fixed, counts


def best_fit_decreasing(counts: np.ndarray) -> list[Pattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one if none has space."""
    capacity = len(counts) - 1
    bins: list[tuple[int, Pattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_idx = bisect_left(bins, (length,))
            free_space, pattern = (
                bins.pop(best_idx)
                if best_idx < len(bins)
                else (capacity, Pattern((), remaining))
            )
            # Adding a piece makes the sequence an even tighter fit, so add as many as possible at once.
            per_sequence = min(free_space // length, remaining)
            num_filled = min(pattern.sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    Pattern((*pattern.runs, (length, per_sequence)), num_filled),
                ),
            )
            if pattern.runs and num_filled < pattern.sequences:
                insort(
                    bins,
                    (free_space, Pattern(pattern.runs, pattern.sequences - num_filled)),
                )
            remaining -= per_sequence * num_filled
    return [pattern for _, pattern in bins]


def _dominant_set(counts: np.ndarray, length: int) -> list[int]:
    """Return up to three piece lengths that dominate every set containing ``length``, or [] if none is provable."""
    free_space = len(counts) - 1 - length
    feasible_lengths = np.arange(free_space + 1)
    candidates = np.repeat(
        feasible_lengths,
        np.minimum(counts[feasible_lengths] - (feasible_lengths == length), 3),
    )
    if not len(candidates):
        return [length]
    longest = int(candidates[-1])
    if longest == free_space:
        return [length, longest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return []
    # Only pairs can still compete. Pair each candidate with the longest preceding one that fits alongside it.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_idx >= 0]
    shorter = candidates[pair_idx[pair_idx >= 0]]
    if (longer + shorter <= longest).all():
        return [length, longest]
    if pair_idx[-1] >= 0 and shorter[-1] == shorter.max():
        return [length, longest, int(shorter[-1])]
    return []
