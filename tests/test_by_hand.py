"""Tests that compare job output with hand-computed results on a synthetic four-product catalog.

    product   text         vector        query   text     vector
    1         oak          (1, 0)        1       oak      (1, 0)
    2         lamp         (0, 1)        2       light    (0, 1)
    3         oak lamp     (0.6, 0.8)
    4         timber zzz   (1, 0)

The base encoder treats "timber" as a synonym of "oak", and "light" as a synonym of "lamp".
"""

from __future__ import annotations

from datetime import datetime
from math import log2, sqrt
from statistics import correlation

import pytest

from shelfscout.plans import builds, catalog, encoding, evaluation, search, tuning
from shelfscout.sources.tables import store_table
from tests.helpers import assert_same_rows, frame, collect_sorted_rows

NOON = datetime(2024, 3, 4, 12)
RANK_2_DISCOUNT = 1 / log2(3)

# A cosine of 0.6 computed from float32 vectors. Correlations near zero are sensitive to the rounding error.
STORED_COSINE = 0.6000000095

TABLES = {
    "products": [
        (1, "oak", None, "Home / Wood", None, None, None, None, None),
        (1, "oak", None, "Home / Wood", None, None, None, None, None),
        (2, "Lamp", None, "Home/Light", "lamp", None, None, None, None),
        (3, "Both", None, "Home / Light", "oak lamp", None, None, None, None),
        (4, "Beam", None, None, "timber zzz", None, None, None, None),
        (None, None, None, None, None, None, None, None, None),
    ],
    "search_queries": [(1, "oak", None), (2, "light", None)],
    "judgments": [
        (1, 1, 1, "Exact"),
        (2, 1, 2, "Partial"),
        (3, 1, 3, "Irrelevant"),
        (4, 2, 2, "Exact"),
        (4, 2, 2, "irrelevant"),
        (5, 2, 9, "Exact"),
    ],
    "product_vectors": [
        (key, [*xy, *[0] * 62])
        for key, xy in enumerate([(1, 0), (0, 1), (0.6, 0.8), (1, 0)], 1)
    ],
    "query_vectors": [
        (key, [*xy, *[0] * 62]) for key, xy in enumerate([(1, 0), (0, 1)], 1)
    ],
    "token_vectors": [
        ("oak", [1, 0], [1]),
        ("timber", [2, 0], None),
        ("lamp", [0, 1], [-1]),
        ("light", [0, 3], None),
    ],
    "dimension_weights": [(0, 1.0), (1, 0.0)],
    "product_updates": [
        (1, 1, NOON, NOON, True, None, None),
        (2, 5, NOON, NOON, False, "light", None),
    ],
    "search_requests": [
        *[(1, NOON, NOON, "oak")] * 2,
        (2, NOON, NOON, "OAK zzz"),
        (3, NOON, NOON, "zzz qq"),
    ],
}

CASES = [
    (
        search.search_hybrid,
        {"k": 2},
        [
            (1, "oak", 1, 1, 1 / 61 + 1 / 61, 1, 1),
            (1, "oak", 2, 3, 1 / 62 + 1 / 63, 2, 3),
            (2, "light", 1, 2, 1 / 61, None, 1),
            (2, "light", 2, 3, 1 / 62, None, 2),
        ],
    ),
    (
        search.search_results_refresh,
        {"k": 2},
        [
            (1, "oak", 1, 1, None, "left"),
            (1, "oak", 4, 2, 1, "moved"),
            (1, "oak", 3, None, 2, "entered"),
            (2, "light", 3, 2, None, "left"),
            (2, "light", 5, None, 2, "entered"),
        ],
    ),
    (
        search.search_collapse_copies,
        {"k": 2},
        [(1, 1, 1, 0.0, 2), (1, 2, 3, 0.8, 1), (2, 1, 2, 0.0, 1), (2, 2, 3, 0.4, 1)],
    ),
    (
        search.product_exposure,
        {"k": 2},
        [(1, 2, 2, 2), (2, 0, 0, 0), (3, 0, 0, 0), (4, 2, 0, 2)],
    ),
    (
        evaluation.ranking_quality,
        {},
        [
            (
                1,
                3,
                2 / 5,
                1.0,
                1.0,
                (1 + 0.75 / log2(5)) / (1 + 0.75 * RANK_2_DISCOUNT),
            ),
            (2, 1, 1 / 5, 0.5, 1.0, 0.5 / (1 + 0.5 * RANK_2_DISCOUNT)),
        ],
    ),
    (
        evaluation.judged_average_precision,
        {},
        [(1, 3, 2, (1 + 2 / 3) / 2, 0.5), (2, 1, 1, 1.0, 1.0)],
    ),
    (
        evaluation.metrics_by_category,
        {},
        [
            (
                "",
                0,
                5,
                3,
                3.6 / 5,
                correlation([1, 0, STORED_COSINE, 1, 1], [1, 0.75, 0, 1, 0]),
            ),
            (
                "Home",
                1,
                5,
                3,
                3.6 / 5,
                correlation([1, 0, STORED_COSINE, 1, 1], [1, 0.75, 0, 1, 0]),
            ),
            (
                "Home / Light",
                2,
                4,
                2,
                2.6 / 4,
                correlation([0, STORED_COSINE, 1, 1], [0.75, 0, 1, 0]),
            ),
            ("Home / Wood", 2, 1, 1, 1.0, None),
        ],
    ),
    (
        evaluation.worst_pairs,
        {"count": 3},
        [
            (1, 1, 2, "oak", "Lamp", 0.0, 0.75, 0.75),
            (2, 1, 3, "oak", "Both", 0.6, 0.0, 0.6),
            (3, 2, 2, "light", "Lamp", 1.0, 0.5, 0.5),
        ],
    ),
    (evaluation.judgment_conflicts, {}, [(2, 2, 2, 1, 0, 1, 0.5, 0.0)]),
    (
        evaluation.text_search_quality,
        {"k": 1},
        [
            ("base", 2, 2, 1.0, 1.0, 0.75),
            ("alt", 2, 1, 0.5, 0.5, 0.5),
            ("hashing", 2, 1, 0.5, 0.5, 0.5),
        ],
    ),
    (
        evaluation.unjudged_top_hits,
        {"k": 2},
        [
            (1, "oak", 2, 4, "Beam", "timber zzz"),
            (2, "light", 2, 3, "Both", "oak lamp"),
        ],
    ),
    (encoding.vocabulary_gaps, {}, [("zzz", 1, 2, 1), ("qq", 0, 1, 1)]),
    (
        catalog.catalog_integrity_report,
        {},
        [
            *(
                ("products", finding, 1, 6)
                for finding in ("null_id", "repeated_id", "no_text", "unjudged")
            ),
            *(
                ("search_queries", finding, 0, 2)
                for finding in ("null_id", "repeated_id", "no_text", "unjudged")
            ),
            *(("judgments", finding, 0, 6) for finding in ("null_id", "no_query")),
            *(
                ("judgments", finding, 1, 6)
                for finding in ("repeated_id", "no_product")
            ),
        ],
    ),
    (
        builds.index_model_swap,
        {"probe": "light"},
        [(1, "Archived", 2, 4, 0, 2), (2, "Production", 1, 4, 2, None)],
    ),
    (
        tuning.tuned_index_search,
        {"k": 2},
        [
            ("base", 1, 1, 1, 0.0, 1),
            ("base", 1, 2, 4, 0.0, None),
            ("base", 2, 1, 2, 0.0, None),
            ("base", 2, 2, 3, 0.4, None),
            ("tuned", 1, 1, 1, 0.0, 1),
            ("tuned", 1, 2, 3, 0.0, None),
        ],
    ),
    # MD5("1") starts with c4ca4238 (3301589560) and MD5("2") starts with c81e728d (3357438605).
    (
        catalog.train_holdout_split,
        {},
        [(1, "train", 3, 3, 1.75 / 3), (2, "train", 3, 2, 2 / 3)],
    ),
    (
        search.search_history_replay,
        {"k": 2},
        [
            (key, *hit)
            for key in (1, 2)
            for hit in [(1, 4, None, 0.0), (2, 3, None, 2 - sqrt(2))]
        ],
    ),
]


@pytest.fixture(scope="module")
def tiny_tables(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("tiny"))
    for name, rows in TABLES.items():
        store_table(frame(spark, name, rows).coalesce(1), data_dir, name)
    return data_dir


@pytest.mark.parametrize(
    ("job", "arguments", "expected"), CASES, ids=[job.__name__ for job, _, _ in CASES]
)
def test_job_matches_hand_computed_result(spark, tiny_tables, job, arguments, expected):
    assert_same_rows(
        collect_sorted_rows(job(spark, tiny_tables, **arguments)), expected
    )


def test_cutoff_curve_below_and_above_intermediate_cosine(spark, tiny_tables):
    curve = evaluation.cutoff_curve(spark, tiny_tables).where(
        "cutoff_percent IN (5, 55, 65, 95)"
    )
    below = (4, 2, 0.5, 2 / 3)
    above = (3, 2, 2 / 3, 2 / 3)
    assert_same_rows(
        collect_sorted_rows(curve),
        [(5, *below), (55, *below), (65, *above), (95, *above)],
    )
