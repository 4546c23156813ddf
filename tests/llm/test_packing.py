"""Tests that sequence packing is lossless and contiguous, and that dominance reduction preserves optimality."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscout.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_sequences,
)
from shelfscout.llm.packing_plan import (
    best_fit_decreasing,
    plan_packing,
    reduce_by_dominance,
)
from shelfscout.llm.tokens import Vocabulary
from tests.helpers import frame, collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_words, token_ids

CAPACITY = 30


def histogram(lengths: list[int], capacity: int = CAPACITY) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def expand_patterns(patterns) -> list[list[int]]:
    return [
        [length for length, repeats in runs for _ in range(repeats)]
        for runs, count in patterns
        for _ in range(count)
    ]


def compute_min_sequence_count(lengths: list[int]) -> int:
    @cache
    def solve(remaining: frozenset) -> tuple[int, int]:
        """Return the minimum sequence count for these pieces and the smallest fill of the last sequence."""
        subproblems = [
            (*solve(remaining - {last}), lengths[last]) for last in remaining
        ]
        candidates = [
            (count, fill + length) if fill + length <= CAPACITY else (count + 1, length)
            for count, fill, length in subproblems
        ]
        return min(candidates, default=(0, CAPACITY))

    return solve(frozenset(range(len(lengths))))[0]


@given(st.lists(st.integers(1, CAPACITY) | st.integers(6, 14), max_size=9))
@settings(deadline=None, max_examples=300)
def test_dominance_reduction_preserves_optimality(lengths):
    patterns, remaining_counts = reduce_by_dominance(histogram(lengths))
    fixed_sequences = expand_patterns(patterns)
    remaining_lengths = np.arange(CAPACITY + 1).repeat(remaining_counts).tolist()
    assert sorted(sum(fixed_sequences, remaining_lengths)) == sorted(lengths)
    assert all(sum(sequence) <= CAPACITY for sequence in fixed_sequences)
    assert len(fixed_sequences) + compute_min_sequence_count(
        remaining_lengths
    ) == compute_min_sequence_count(lengths)


def test_dominance_reduction_packs_sequences_of_up_to_three_pieces():
    patterns, remaining_counts = reduce_by_dominance(
        histogram([29, 21, 9, 20, 8, 12, 10, 7])
    )
    assert expand_patterns(patterns) == [[29], [21, 9], [20, 10], [12, 8, 7]]
    assert not remaining_counts.any()


@given(st.lists(st.integers(1, CAPACITY) | st.integers(2, 5), max_size=60))
@settings(deadline=None)
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= CAPACITY), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    assert sorted(
        map(sum, expand_patterns(best_fit_decreasing(histogram(lengths))))
    ) == sorted(fills)


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    counts = (
        histogram(
            np.random.default_rng(0).lognormal(6.3, 1, 200_000).astype(int) % 2048 + 1,
            2048,
        )
        * 100_003
    )
    plan = plan_packing(counts)
    assert len(plan) < 3 * 2048
    assert (
        sum(pattern.sequences for pattern in plan)
        < 1.002 * (counts @ np.arange(2049)) / 2048
    )


def test_packed_sequences_preserve_all_token_ids(spark):
    rng, capacity = random.Random(0), 256
    texts = [*EDGE_CASE_TEXTS, "a" + " a" * 254, "a" + " a" * 255]
    texts += [" ".join(generate_words(rng, rng.randrange(150))) for _ in range(300)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = frame(spark, DOCS_SCHEMA, rows).withColumn("length", F.lit("clash"))
    pieces = tokenize_and_split(docs, Vocabulary.load(spark), capacity)
    packed = pack_sequences(
        pieces.withColumns(
            {"offset": F.lit(-1), "rank": F.create_map(F.lit(1), F.lit(2))}
        ),
        capacity,
    )
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "rank",
        "sequence_id",
        "offset",
    ]

    expected = Counter()
    for doc_id, ids in (
        (doc_id, np.array(token_ids(text), "<u4")) for doc_id, text in rows
    ):
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            expected[
                doc_id,
                piece,
                max(end - capacity, 0),
                ids[max(end - capacity, 0) : end].tobytes(),
            ] += 1
    packed_rows = sorted(packed.collect(), key=lambda row: row.offset)
    sequence_bytes = defaultdict(bytes)
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, bytes(row.ids)) for row in packed_rows
        )
        == expected
    )
    for row in packed_rows:
        assert (
            4 * row.offset == len(sequence_bytes[row.sequence_id])
            and row.offset + row.length <= capacity
        )
        sequence_bytes[row.sequence_id] += row.ids
    assert sorted(sequence_bytes) == list(range(len(sequence_bytes)))
    assert len(sequence_bytes) <= 1.01 * math.ceil(
        sum(row.length for row in packed_rows) / capacity
    )
    assert (
        dict(
            collect_sorted_rows(assemble_sequences(packed).select("sequence_id", "ids"))
        )
        == sequence_bytes
    )


def test_layout_is_independent_of_partitioning(spark, configure):
    pieces = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 30 + 1) AS length"
    )
    layout = collect_sorted_rows(pack_sequences(pieces, CAPACITY))
    configure({"spark.sql.shuffle.partitions": 3})
    assert (
        collect_sorted_rows(pack_sequences(pieces.repartition(5), CAPACITY)) == layout
    )


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_sequences(
            tokenize_and_split(frame(spark, DOCS_SCHEMA, []), Vocabulary.load(spark))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(
            frame(spark, "length int", [(None,), (0,), (31,), (30,)]), CAPACITY
        )
