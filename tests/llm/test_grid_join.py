"""Test the grid order join against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscout.llm.grid_join import (
    candidate_block_pairs,
    candidate_interval_pairs,
    near_duplicate_vectors,
    principal_axes,
)
from tests.brute_force import l2_normalize
from tests.helpers import frame, collect_sorted_rows
from tests.llm.corpus import find_connected_components

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 6,
    [1.0] * 5 + [None],
    [1.0] * 5 + [math.nan],
    [1.0] * 5 + [-math.inf],
]


@pytest.mark.parametrize("block_rows", [2048, 12])
def test_edge_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(600, 6)) * [3, 2, 1, 1, 1, 1]).astype(np.float32)
    matrix[:100] = matrix[0]
    matrix[100:150] = matrix[100] * rng.uniform(1e-20, 1e20, (50, 1))
    labels = np.minimum(rng.integers(0, 4, 600), 1)
    ids = rng.permutation(600) - 50
    unit_vectors = l2_normalize(matrix.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    roots = find_connected_components(ids, ids[np.argwhere(adjacency)])
    expected = [
        (key, degree, roots[key], roots[key] == key)
        for key, degree in zip(ids, adjacency.sum(axis=1))
    ]

    singletons = [
        *((vector, 1) for vector in INVALID_VECTORS * 2),
        *[(matrix[0].tolist(), None)] * 2,
    ]
    rows = [
        *zip(ids, matrix.tolist(), labels),
        *((1000 + i, *singleton) for i, singleton in enumerate(singletons)),
    ]
    expected += [(key, 0, key, True) for key in range(1000, 1000 + len(singletons))]
    rows += [
        (2000, [1.0, 0.1], 1),
        (2001, [1.0, 0.0], 1),
        rows[0],
        (None, *rows[0][1:]),
    ]
    expected += [(2000, 1, 2000, True), (2001, 1, 2000, False)]
    vectors_df = frame(spark, VECTORS_SCHEMA, rows).withColumns(
        {"node": F.lit("clash"), "kept": F.lit(0)}
    )
    assert collect_sorted_rows(
        near_duplicate_vectors(vectors_df, axes=4, block_rows=block_rows)
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(frame(spark, VECTORS_SCHEMA, [])).collect() == []


def test_first_principal_axis_has_largest_variance(spark):
    matrix = np.random.default_rng(0).normal(size=(500, 3)) * [0.01, 0.3, 0.05] + [
        1,
        0,
        0,
    ]
    axes = principal_axes(
        frame(spark, "embedding array<float>", list(zip(matrix.tolist()))), 2
    )
    np.testing.assert_allclose(axes.T @ axes, np.eye(2), atol=1e-12)
    assert abs(axes[1, 0]) > 0.99


def test_collinear_blocks_pair_only_with_self_and_neighbours(spark):
    boxes_df = spark.range(600).selectExpr(
        "0 AS space", "id AS block", "array(id + 0D) low", "array(id + 0.9D) high"
    )
    assert collect_sorted_rows(candidate_block_pairs(boxes_df, 1, 0.5)) == [
        (0, left, right)
        for left in range(600)
        for right in (left, left + 1)
        if right < 600
    ]


def test_distant_interval_pairs_are_pruned():
    points = np.arange(4096.0)[:, None]
    full_range = slice(0, 4096)
    candidates = {
        (left.start, right.start)
        for left, right in candidate_interval_pairs(
            points, full_range, full_range, 1.5, 64
        )
    }
    assert len(candidates) == 64 + 63 and all(
        abs(left - right) <= 64 for left, right in candidates
    )
