"""Tests that exact nearest-neighbour search matches brute force under every execution strategy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscout.bounded import BROADCAST_BYTES_SETTING, TASK_BYTES_SETTING
from shelfscout.encoders import HashingEncoder, TokenVectorEncoder
from shelfscout.matrices import to_vectors
from shelfscout.operators.neighbours import nearest, nearest_by_metrics, within_radius
from shelfscout.operators.scoring import ScoringConfig, _CandidateFilter, search_batches
from shelfscout.operators.search import lexical_hits, semantic_hits
from shelfscout.plans import search
from tests.brute_force import squared_distances, stored_vectors, l2_normalize
from tests.helpers import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    parametrize_datasets,
)

LAYOUTS = {
    "broadcast": {},
    "tiles": {
        BROADCAST_BYTES_SETTING: 1,
        TASK_BYTES_SETTING: 1000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    },
}


@pytest.fixture(params=LAYOUTS)
def layout(request, configure):
    configure(LAYOUTS[request.param])


@pytest.fixture(scope="module")
def points() -> tuple[np.ndarray, np.ndarray]:
    """Return query and product vectors of small integers to force distance ties. A third of the products are identical."""
    rng = np.random.default_rng(0)
    queries = rng.integers(1, 5, (25, 4))
    products = rng.integers(-2, 5, (120, 4))
    products[::3] = queries[0]
    return queries.astype(float), products.astype(float)


def create_vector_dfs(spark, points):
    tables = ("query_vectors", "product_vectors")
    return [
        frame(spark, table, list(enumerate(matrix.tolist()))[::-1])
        for table, matrix in zip(tables, points)
    ]


def ranked(
    query: np.ndarray, products: np.ndarray, metric: str = "l2sq", among=None
) -> list[tuple]:
    """Return (rank, product_id, value) for each product, best first, optionally filtered by the `among` mask."""
    values = {
        "l2sq": squared_distances(query, products),
        "dot": (products * query).sum(axis=1),
        "cosine": (l2_normalize(products) * l2_normalize(query)).sum(axis=1),
    }[metric]
    costs = {"l2sq": values, "dot": -values, "cosine": -values.round(9)}[metric]
    sorted_ids = [
        product_id
        for product_id in np.argsort(costs, kind="stable")
        if among is None or among[product_id]
    ]
    return [
        (rank, product_id, values[product_id])
        for rank, product_id in enumerate(sorted_ids, start=1)
    ]


@pytest.mark.parametrize("metric", ["l2sq", "cosine", "dot"])
def test_nearest_matches_brute_force(spark, layout, points, metric):
    hits = nearest(
        *create_vector_dfs(spark, points),
        ScoringConfig(4, metric, 9 if metric == "cosine" else None),
        k=6,
    )
    expected = [
        (query_id, *hit)
        for query_id, query in enumerate(points[0])
        for hit in ranked(query, points[1], metric)[:6]
    ]
    assert_same_rows(collect_sorted_rows(hits), expected)


def test_multi_metric_search_matches_brute_force(spark, layout, points):
    expected = [
        (query_id, metric, *hit)
        for query_id, query in enumerate(points[0])
        for metric in ("dot", "l2sq")
        for hit in ranked(query, points[1], metric)[:6]
    ]
    assert_same_rows(
        collect_sorted_rows(
            nearest_by_metrics(
                *create_vector_dfs(spark, points), 4, ["l2sq", "dot", "dot"], k=6
            )
        ),
        expected,
    )


def test_two_metrics_share_one_scan(spark, small_tables):
    one_metric_plan, two_metric_plan = (
        get_physical_plan(job(spark, small_tables))
        for job in (search.knn_squared_distance, search.knn_cosine_and_dot)
    )
    assert (
        one_metric_plan.count("Scan parquet")
        == two_metric_plan.count("Scan parquet")
        > 0
    )


def test_large_query_set_repartitions_single_partition_products(spark, points):
    queries = spark.range(20_000).selectExpr(
        "id AS query_id", "array(1F, 2F, 3F, 4F) AS embedding"
    )
    hits = nearest(
        queries, create_vector_dfs(spark, points)[1].coalesce(1), ScoringConfig(4)
    )
    assert "hashpartitioning(product_id" in get_physical_plan(hits)
    expected = [(*hit, 20_000) for hit in ranked(np.arange(1.0, 5), points[1])[:5]]
    assert_same_rows(
        collect_sorted_rows(hits.groupBy("rank", "product_id", "distance").count()),
        expected,
    )


@pytest.mark.parametrize("groups_per_district", [1, 3])
def test_search_is_restricted_to_query_groups(
    spark, layout, points, groups_per_district
):
    queries, products = create_vector_dfs(spark, points)
    hits = nearest(
        queries.selectExpr(
            "*", "slice(array(query_id % 7, 7, 8, 99), 1, int(query_id % 5)) AS groups"
        ),
        products.selectExpr("*", "least(product_id % 12, 8) AS `group`"),
        ScoringConfig(4),
        carry=["group"],
        groups_per_district=groups_per_district,
    )
    groups = np.minimum(np.arange(120) % 12, 8)
    expected = [
        (query_id, *hit, groups[hit[1]])
        for query_id, query in enumerate(points[0])
        for hit in ranked(
            query,
            points[1],
            among=np.isin(groups, [query_id % 7, 7, 8, 99][: query_id % 5]),
        )[:5]
    ]
    assert_same_rows(collect_sorted_rows(hits), expected)


def test_radius_search_returns_all_hits_including_boundary(spark, layout, points):
    hits = within_radius(
        *create_vector_dfs(spark, points), ScoringConfig(4), 9.0
    ).select("query_id", "rank", "product_id", "distance")
    expected = [
        (query_id, *hit)
        for query_id, query in enumerate(points[0])
        for hit in ranked(query, points[1])
        if hit[2] <= 9
    ]
    assert_same_rows(collect_sorted_rows(hits), expected)


def test_nearest_handles_fewer_than_k_products_and_empty_inputs(spark, layout, points):
    queries, products = create_vector_dfs(spark, points)
    assert nearest(
        queries, products.where("product_id < 2"), ScoringConfig(4)
    ).count() == 2 * len(points[0])
    assert (
        nearest(queries, products.where("product_id < 0"), ScoringConfig(4)).count()
        == 0
    )
    assert (
        nearest(queries.where("query_id < 0"), products, ScoringConfig(4)).count() == 0
    )


def test_invalid_and_zero_vectors_are_excluded_from_queries_and_products(spark, layout):
    vectors = list(
        enumerate(
            [
                [1, 2],
                None,
                [],
                [1],
                [1, 2, 3],
                [0, -0.0],
                [1, None],
                [1, np.nan],
                [1, np.inf],
            ]
        )
    )
    queries, products = (
        frame(spark, table, vectors) for table in ("query_vectors", "product_vectors")
    )
    assert collect_sorted_rows(nearest(queries, products, ScoringConfig(2))) == [
        (0, 1, 0, 0.0)
    ]


def test_unknown_metric_is_rejected():
    with pytest.raises(ValueError, match="manhattan"):
        ScoringConfig(4, "manhattan")


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10_000),
    metric=st.sampled_from(["l2sq", "dot"]),
    k=st.integers(1, 8),
    batch_rows=st.integers(1, 200),
    spread=st.sampled_from([1.0, 1e-4, 1e-9]),
    sizes=st.lists(
        st.sampled_from([1.0, 1e-30, 1e-8, 1e8, 1e30]), min_size=1, max_size=3
    ),
)
def test_float32_prefilter_has_no_false_negatives(
    seed, metric, k, batch_rows, spread, sizes
):
    rng = np.random.default_rng(seed)
    vectors = (rng.normal(size=6) + spread * rng.normal(size=(160, 6))) * rng.choice(
        sizes, (160, 1)
    )
    queries = vectors[:10]
    products = vectors[10:]
    scoring = ScoringConfig(6, metric)
    batches = pa.table(
        {"product_id": range(150), "embedding": to_vectors(products)}
    ).to_batches(batch_rows)
    hit_batches = search_batches(
        pa.table({"query_id": range(10), "embedding": to_vectors(queries)}),
        batches,
        scoring,
        k,
        (),
    )
    expected = [
        (query_id, product_id)
        for query_id, query in enumerate(queries)
        for product_id in np.argsort(
            scoring.costs(scoring.values(np.tile(query, (150, 1)), products)),
            kind="stable",
        )[:k]
    ]
    assert collect_sorted_rows(
        pa.Table.from_batches(hit_batches).select(["query_id", "product_id"])
    ) == sorted(expected)


@parametrize_datasets("small_tables", "awkward_tables")
def test_diversified_search_matches_brute_force(spark, data_dir):
    queries, products = (
        stored_vectors(data_dir, side).nonzero() for side in ("query", "product")
    )
    unit_vectors = l2_normalize(products.matrix)
    expected = []
    for query_id, query in zip(queries.ids, queries.matrix):
        candidates, selected = {
            product: cosine
            for _, product, cosine in ranked(query, products.matrix, "cosine")[:20]
        }, []
        for rank in range(1, 6):
            mmr_scores = {
                product: (
                    (cosine - max(unit_vectors[selected] @ unit_vectors[product])) / 2
                    if selected
                    else cosine
                )
                for product, cosine in candidates.items()
            }
            selected.append(
                min(
                    (-round(score, 9), product) for product, score in mmr_scores.items()
                )[1]
            )
            expected.append(
                (
                    query_id,
                    rank,
                    products.ids[selected[-1]],
                    candidates.pop(selected[-1]),
                )
            )
    assert_same_rows(
        collect_sorted_rows(search.search_diversified(spark, data_dir)), expected
    )


def create_text_dfs(spark):
    documents = frame(
        spark,
        "product_id long, product_text string",
        [(1, "lamp"), (2, "oak lamp"), (3, "Oak")],
    )
    return frame(spark, "query string", [("oak",)]), documents


def test_semantic_search_uses_one_python_worker_per_task(spark):
    weights = frame(
        spark, "token string, vector array<float>", [("oak", [1, 0]), ("lamp", [0, 1])]
    )
    hits = semantic_hits(*create_text_dfs(spark), TokenVectorEncoder(weights, 2))
    assert "ArrowEvalPython" not in get_physical_plan(hits)
    assert_same_rows(
        collect_sorted_rows(hits),
        [("oak", 1, 3, 0.0), ("oak", 2, 2, 2 - 2**0.5), ("oak", 3, 1, 2.0)],
    )


@pytest.mark.parametrize(
    ("lengths", "most_scored"),
    [([1.0], 0.25), ([0.8, 1.3], 0.5), ([1e-30, 1.0, 1e8], 1.0)],
)
def test_large_query_set_prunes_products_by_angle_without_losing_hits(
    monkeypatch, lengths, most_scored
):
    rng = np.random.default_rng(0)
    scoring = ScoringConfig(8)
    unit_vectors = l2_normalize(
        rng.normal(rng.choice(rng.normal(size=(12, 8)), 6100), 0.1)
    )
    queries, products = np.split(unit_vectors * rng.choice(lengths, (6100, 1)), [2100])
    products[::50] = products[0]
    scored_counts = []
    original_filter = _CandidateFilter._with_a_chance

    def filter_spy(candidate_filter, indices, lower_bounds):
        scored_counts.append(lower_bounds.size)
        return original_filter(candidate_filter, indices, lower_bounds)

    monkeypatch.setattr(_CandidateFilter, "_with_a_chance", filter_spy)
    batches = pa.table(
        {"product_id": range(4000), "embedding": to_vectors(products)}
    ).to_batches(3900)
    query_table = pa.table({"query_id": range(2100), "embedding": to_vectors(queries)})
    hits = pa.Table.from_batches(search_batches(query_table, batches, scoring, 5, ()))
    expected = [
        np.argsort(scoring.values(query, products), kind="stable")[:5]
        for query in queries
    ]
    np.testing.assert_array_equal(hits["product_id"], np.ravel(expected))
    assert sum(scored_counts) <= most_scored * len(queries) * len(products)


def test_lexical_search_uses_one_python_worker_per_task(spark):
    hits = lexical_hits(*create_text_dfs(spark), HashingEncoder())
    assert "ArrowEvalPython" not in get_physical_plan(hits)
    assert_same_rows(
        collect_sorted_rows(hits), [("oak", 1, 3, 1.0), ("oak", 2, 2, 0.5**0.5)]
    )


def test_large_query_set_does_not_shuffle_well_partitioned_products(spark):
    queries = spark.range(20_000).selectExpr(
        "id AS query_id", "array(1F, 0F) AS embedding"
    )
    partitioned_df = spark.range(
        500, numPartitions=5 * spark.sparkContext.defaultParallelism
    )
    hits = nearest(
        queries,
        partitioned_df.selectExpr(
            "id AS product_id", "array(1F, float(id)) AS embedding"
        ),
        ScoringConfig(2),
        k=2,
    )
    assert "hashpartitioning(product_id" not in get_physical_plan(
        hits
    ) and "Coalesce" in get_physical_plan(hits)
    assert collect_sorted_rows(hits.groupBy("rank", "product_id").count()) == [
        (1, 0, 20_000),
        (2, 1, 20_000),
    ]
