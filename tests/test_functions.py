"""Tests for column expressions using hand-written input rows."""

from __future__ import annotations

import numpy as np
import pytest

from shelfscout.functions import vectors
from shelfscout.functions.grades import label_score
from shelfscout.functions.moments import Moments
from shelfscout.functions.text import category_levels, has_feature, tokens
from tests.helpers import assert_same_rows, frame, collect_sorted_rows

NAN, INF = float("nan"), float("inf")


def assert_expression_results(
    spark, schema: str, cases: list[tuple], expression
) -> None:
    """Check the expression against each case, given as a tuple of input values followed by the expected value."""
    input_df = frame(
        spark,
        f"number int, {schema}",
        [(i, *case[:-1]) for i, case in enumerate(cases)],
    )
    expected = [(i, case[-1]) for i, case in enumerate(cases)]
    for df in (input_df, input_df.coalesce(1)):
        assert_same_rows(collect_sorted_rows(df.select("number", expression)), expected)


def test_label_score(spark):
    cases = [("Exact", 1.0), ("EXACT", 1.0), ("PARTIAL", 0.75)]
    cases += [
        (label, 0.0)
        for label in ("irrelevant", "other", " exact", "exact\n", "inexact", None)
    ]
    assert_expression_results(spark, "label string", cases, label_score())


def test_tokens(spark):
    cases = [
        ('42" OAK-table', ["42", "oak", "table"]),
        ("café décor", ["caf", "d", "cor"]),
        ("диван", []),
        (None, []),
    ]
    assert_expression_results(spark, "text string", cases, tokens("text"))


def test_has_feature(spark):
    cases = [
        ("a:b| Material : OAK ", True),
        ("material:oak:dark", False),
        ("topmaterial:oak", False),
        ("material|oak", False),
    ]
    assert_expression_results(
        spark, "features string", cases, has_feature("features", "material", "Oak")
    )


def test_category_levels(spark):
    assert_expression_results(
        spark,
        "path string",
        [(" / A /b//C d ", ["A", "b", "C d"]), ("", []), (None, [])],
        category_levels("path"),
    )


def test_is_finite(spark):
    cases = [
        ([1, -3e38], True),
        ([], True),
        (None, False),
        *(([1, invalid], False) for invalid in (None, NAN, INF, -INF)),
    ]
    assert_expression_results(spark, "x array<float>", cases, vectors.is_finite("x"))


def test_normalize(spark):
    cases = [
        ([3, 4], [0.6, 0.8]),
        ([3e30, 4e30], [0.6, 0.8]),
        ([0, 0], [0.0, 0.0]),
        ([], []),
        (None, None),
    ]
    assert_expression_results(spark, "x array<float>", cases, vectors.normalize("x"))


def test_norm(spark):
    cases = [
        ([3, 4], 5.0),
        ([], 0.0),
        (None, None),
        ([0], 0.0),
        *(([1, invalid], None) for invalid in (None, NAN, -INF)),
    ]
    assert_expression_results(spark, "x array<float>", cases, vectors.norm("x"))


def test_cosine(spark):
    cases = [
        ([3, 4], [6, 8], 1.0),
        ([1, 0], [-2, 0], -1.0),
        ([0, 0], [1, 2], 0.0),
        ([1, 2, 2], [0, 0, 1], 2 / 3),
    ]
    cases += [
        ([1, 2], invalid, None)
        for invalid in ([1, 2, 3], [], None, [1, None], [NAN, 1], [INF, 1])
    ]
    cases += [(None, [1, 2], None), ([], [], None), ([0, 0], [INF, 1], None)]
    assert_expression_results(
        spark, "x array<float>, y array<float>", cases, vectors.cosine("x", "y")
    )


def test_distance_is_consistent_with_cosine_for_high_dimensional_unit_vectors(spark):
    left, right = np.random.default_rng(0).normal(size=(2, 5, 384))
    pairs = frame(
        spark,
        "x array<double>, y array<double>",
        list(zip(left.tolist(), right.tolist())),
    )
    normalized_df = pairs.select(
        vectors.normalize("x").alias("x"), vectors.normalize("y").alias("y")
    )
    for distance, cosine in normalized_df.select(
        vectors.squared_distance("x", "y"), vectors.dot("x", "y")
    ).collect():
        assert distance == pytest.approx(2 - 2 * cosine)


def test_merged_weighted_moments_match_statistics_of_repeated_rows(spark):
    rng = np.random.default_rng(0)
    moments = Moments(weight="weight")
    x = rng.random(50)
    y = rng.random(50)
    weights = rng.integers(1, 9, 50)
    df = frame(
        spark,
        "part int, cosine double, score double, weight bigint",
        list(zip(np.arange(50) % 4, x, y, weights)),
    )
    merged = df.groupBy("part").agg(*moments.of_rows()).agg(*moments.merged())
    x = np.repeat(x, weights)
    y = np.repeat(y, weights)
    stats = merged.select(
        moments.count(),
        moments.mean_x(),
        moments.mean_squared_difference(),
        moments.correlation(),
    )
    assert tuple(stats.first()) == pytest.approx(
        (len(x), x.mean(), ((x - y) ** 2).mean(), np.corrcoef(x, y)[0, 1])
    )


def test_correlation_is_null_when_undefined(spark):
    rows = [
        (1, 0.3, 1.0, 5),
        (2, 0.1, 0.75, 3),
        (2, 0.7, 0.75, 7),
        (3, 0.1, 0.0, 3),
        (3, 0.1, 1.0, 7),
    ]
    rows += [(4, 0.1, 1.0, 1), (4, 0.2, 0.0, 1)]
    moments = Moments(weight="weight")
    groups = frame(
        spark, "part int, cosine double, score double, weight bigint", rows
    ).groupBy("part")
    correlations = groups.agg(*moments.of_rows()).select("part", moments.correlation())
    assert_same_rows(
        collect_sorted_rows(correlations), [(1, None), (2, None), (3, None), (4, -1.0)]
    )
