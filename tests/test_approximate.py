"""Tests that approximate search returns exact distances with high recall while scoring far fewer candidates."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscout.bounded import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    TASK_BYTES_SETTING,
)
from shelfscout.matrices import to_vectors
from shelfscout.operators.approximate import find_similar_products
from shelfscout.operators.cell_index import CellIndex
from shelfscout.operators.cell_tree import CellTree
from shelfscout.operators.cells import random_cells, train_cells
from shelfscout.operators.neighbours import nearest
from shelfscout.operators.quantization import CompressedIndex
from shelfscout.operators.scoring import ScoringConfig
from shelfscout.operators.stored_vectors import StoredVectors
from shelfscout.plans import approximate, inputs
from shelfscout.sources.tables import table_path
from tests import brute_force
from tests.brute_force import (
    Vectors,
    validate_hits_and_get_recall,
    kth_distances,
    squared_distances,
    stored_vectors,
)
from tests.helpers import (
    frame,
    collect_sorted_rows,
    parametrize_datasets,
    get_shuffle_write_bytes,
)


def load_nonzero_vectors(data_dir: str) -> tuple[Vectors, Vectors]:
    return (
        stored_vectors(data_dir, "query").nonzero(),
        stored_vectors(data_dir, "product").nonzero(),
    )


def create_vector_df(spark, matrix: np.ndarray, first_id: int = 0):
    return frame(spark, "product_vectors", list(enumerate(matrix.tolist(), first_id)))


@pytest.mark.parametrize(
    ("job", "least_recall", "most_candidates"),
    [
        (approximate.knn_cells_approx, 0.9, lambda num_products: num_products / 4),
        (approximate.knn_projection_approx, 0.8, lambda num_products: num_products / 3),
        (
            approximate.knn_compressed_approx,
            0.9,
            lambda num_products: max(100, num_products / 100),
        ),
    ],
    ids=["cells", "random buckets", "compressed"],
)
@parametrize_datasets("tables", "awkward_tables")
def test_vector_search_meets_recall_target(
    spark, data_dir, job, least_recall, most_candidates
):
    queries, products = load_nonzero_vectors(data_dir)
    hits = job(spark, data_dir).toPandas()
    assert (
        validate_hits_and_get_recall(hits, "query_id", queries, products)
        >= least_recall
    )
    assert hits.candidates.between(5, len(products.ids)).all()
    if len(products.ids) >= 1000:
        assert hits.candidates.mean() <= most_candidates(len(products.ids))


def write_vectors(
    output_dir, queries: np.ndarray, products: np.ndarray
) -> tuple[Vectors, Vectors]:
    output_dir.mkdir()
    matrices = {
        "query": queries.astype(np.float32),
        "product": products.astype(np.float32),
    }
    for entity, matrix in matrices.items():
        table = pa.table(
            {f"{entity}_id": np.arange(len(matrix)), "embedding": to_vectors(matrix)}
        )
        pq.write_table(table, table_path(str(output_dir), f"{entity}_vectors"))
    return tuple(
        Vectors(np.arange(len(matrix)), matrix.astype(float))
        for matrix in matrices.values()
    )


def test_candidate_count_scales_with_near_duplicate_catalog(spark, tables, tmp_path):
    queries, originals = load_nonzero_vectors(tables)
    near_duplicates = originals.matrix[:600].repeat(
        200, axis=0
    ) + np.random.default_rng(0).normal(0, 0.01, (120_000, 64))
    vector_sets = write_vectors(
        tmp_path / "copies", queries.matrix[:60], near_duplicates
    )
    hits = approximate.knn_compressed_approx(spark, f"{tmp_path}/copies").toPandas()
    assert validate_hits_and_get_recall(hits, "query_id", *vector_sets) >= 0.9
    assert set(hits.candidates) == {1200}


@pytest.mark.parametrize(
    ("job", "least_recall", "most_growth"),
    [
        (approximate.knn_cells_approx, 0.9, 4),
        (approximate.knn_projection_approx, 0.8, 10),
    ],
    ids=["cells", "random buckets"],
)
def test_candidate_count_grows_sublinearly_with_catalog_size(
    spark, tmp_path, job, least_recall, most_growth
):
    rng = np.random.default_rng(0)
    mean_candidates = []
    latent_factors = (
        rng.normal(size=(4, 24, 64)) * np.array([1, 0.5, 0.4, 0.3])[:, None, None]
    )

    def sample_vectors(count: int) -> np.ndarray:
        return brute_force.l2_normalize(
            rng.normal(sum(rng.choice(factor, count) for factor in latent_factors), 0.1)
        )

    for size in (2_000, 50_000):
        vector_sets = write_vectors(
            tmp_path / str(size), sample_vectors(100), sample_vectors(size)
        )
        hits = job(spark, f"{tmp_path}/{size}").toPandas()
        assert (
            validate_hits_and_get_recall(hits, "query_id", *vector_sets) >= least_recall
        )
        mean_candidates.append(hits.candidates.mean())
    assert mean_candidates[1] <= most_growth * mean_candidates[0]


def test_cell_tree_prunes_partitions_for_single_query(spark, tmp_path):
    matrix = np.random.default_rng(0).uniform(1, 2, (20_000, 2))
    tree = CellTree(spark, str(tmp_path))
    query = frame(spark, "query_vectors", [(0, [1.5, 1.5])])
    tree.build(StoredVectors.of(create_vector_df(spark, matrix), 2))
    hits = collect_sorted_rows(tree.search(query))
    members = tree.members().toPandas()
    near_partitions = set(
        members.shelf[squared_distances(1.5, matrix[members.product_id]) < 0.11**2]
    )
    far_partitions = set(members.shelf) - near_partitions
    assert len(hits) == 5 and len(far_partitions) >= 4
    # Corrupt the partitions that should be pruned, so the search fails if it reads any of them.
    for path in (
        path
        for partition in far_partitions
        for path in tmp_path.rglob(f"shelf={partition}/*.parquet")
    ):
        path.write_bytes(b"not parquet")
    assert collect_sorted_rows(tree.search(query)) == hits


def test_cell_tree_is_exact_with_all_probes_and_handles_bulk_deletes(
    spark, configure, tmp_path
):
    configure({HOT_KEY_ROWS_SETTING: 20, BROADCAST_BYTES_SETTING: 1})
    matrix = np.random.default_rng(0).normal(size=(900, 4))
    matrix[::3] = matrix[0]
    products = create_vector_df(spark, matrix)
    queries = create_vector_df(spark, matrix[:60]).toDF("query_id", "embedding")
    tree = CellTree(spark, str(tmp_path))
    tree.build(StoredVectors.of(products, 4))
    exact_hits = nearest(queries, products, ScoringConfig(4))
    assert collect_sorted_rows(
        tree.search(queries, probes=900).select(exact_hits.columns)
    ) == collect_sorted_rows(exact_hits)

    tree.update(
        products.where("product_id >= 4"),
        create_vector_df(spark, -matrix[:1], first_id=5000),
    )
    assert collect_sorted_rows(tree.search(queries).groupBy("product_id").count()) == [
        (key, 60) for key in (0, 1, 2, 3, 5000)
    ]


@parametrize_datasets("tables", "awkward_tables")
def test_batch_search_meets_recall_target(spark, data_dir):
    requests = brute_force.encode_requests(data_dir).nonzero()
    documents = brute_force.encode_documents(data_dir).nonzero()
    hits = approximate.batch_search_approx(spark, data_dir).toPandas()
    assert validate_hits_and_get_recall(hits, "request_id", requests, documents) >= 0.8
    if len(documents.ids) >= 1000:
        assert hits.candidates.mean() <= len(documents.ids) / 3


@parametrize_datasets("tables", "awkward_tables")
def test_similar_products_returns_neighbours_for_every_product(spark, data_dir):
    _, products = load_nonzero_vectors(data_dir)
    hits = approximate.similar_products(spark, data_dir).toPandas()
    assert (hits.product_id != hits.neighbour_id).all()
    assert (
        validate_hits_and_get_recall(
            hits, "product_id", products, products, "neighbour_id"
        )
        >= 0.9
    )


def test_similar_products_limits_shuffle_fan_out(spark):
    matrix = np.random.default_rng(0).normal(size=(3000, 64)).astype(np.float32)
    bytes_before = get_shuffle_write_bytes(spark)
    assert (
        len(
            collect_sorted_rows(
                find_similar_products(create_vector_df(spark, matrix), 64)
            )
        )
        == 5 * 3000
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 12 * matrix.nbytes


def test_similar_products_meets_recall_target_on_large_noisy_catalog(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(rng.choice(rng.normal(size=(3, 64)), 12_000))
        .astype(np.float32)
        .astype(float)
    )
    hits = find_similar_products(create_vector_df(spark, matrix), 64).toPandas()
    assert len(hits) == 5 * len(matrix)
    sample = hits[hits.product_id < 200]
    assert (
        sample.distance
        <= kth_distances(matrix[:200], matrix, 6)[sample.product_id] + 1e-9
    ).mean() >= 0.9


def test_skewed_cell_tree_returns_all_hits_and_counts_each_candidate_once(
    spark, configure, tmp_path
):
    matrix = np.random.default_rng(0).normal(size=(700, 4))
    matrix[400:] = 1 + matrix[400:] / 100
    products = create_vector_df(spark, matrix)
    queries = create_vector_df(spark, matrix[::20]).toDF("query_id", "embedding")
    tree = CellTree(spark, str(tmp_path))
    new_products = products.where("product_id >= 400")
    tree.build(StoredVectors.of(products.where("product_id < 400"), 4))
    configure({TASK_BYTES_SETTING: 3200})
    tree.update(new_products, new_products)
    exact_hits = nearest(queries, products, ScoringConfig(4)).selectExpr(
        "*", "700L AS candidates"
    )
    assert collect_sorted_rows(
        tree.search(queries, probes=700).select(exact_hits.columns)
    ) == collect_sorted_rows(exact_hits)


def test_similar_products_returns_all_other_products_for_tiny_catalog(spark):
    hits = find_similar_products(
        create_vector_df(spark, np.array([[1.0, 0], [1, 0], [0, 2]])), width=2
    )
    assert collect_sorted_rows(hits) == [
        (0, 1, 1, 0),
        (0, 2, 2, 5),
        (1, 1, 0, 0),
        (1, 2, 2, 5),
        (2, 1, 0, 5),
        (2, 2, 1, 5),
    ]


@parametrize_datasets("tables", "awkward_tables")
def test_cell_training_converges(spark, data_dir):
    _, products = load_nonzero_vectors(data_dir)
    assignments = (
        approximate.train_index_cells(spark, data_dir)
        .toPandas()
        .sort_values("product_id")
    )
    assert assignments.product_id.tolist() == products.ids.tolist()

    _, vector_ids = np.unique(products.matrix, axis=0, return_inverse=True)
    assert sorted(set(assignments.cell)) == list(range(min(32, vector_ids.max() + 1)))
    assert (assignments.groupby(vector_ids).cell.nunique() == 1).all()

    centroids = (
        pd.DataFrame(products.matrix)
        .groupby(assignments.cell.to_numpy())
        .mean()
        .to_numpy()
    )
    np.testing.assert_allclose(
        assignments.distance,
        squared_distances(products.matrix, centroids[assignments.cell]),
        atol=1e-12,
    )
    reassigned_inertia = np.min(
        [squared_distances(centroid, products.matrix) for centroid in centroids], axis=0
    ).sum()
    assert reassigned_inertia >= 0.995 * assignments.distance.sum()


def test_seeded_cell_training_is_independent_of_partitioning(spark, small_tables):
    products = inputs.load_searchable_products(spark, small_tables, 64)
    repartitioned = StoredVectors.of(products.rows().repartition(5), 64)
    first, second = (
        train_cells(vectors, 8, seed=3) for vectors in (products, repartitioned)
    )
    np.testing.assert_allclose(first.centres, second.centres, atol=1e-12)
    assert not np.allclose(first.centres, train_cells(products, 8, seed=4).centres)


def test_rare_vectors_get_own_cells_when_duplicates_dominate_sample(spark):
    products = spark.range(60_000).selectExpr(
        "id AS product_id", "array(float(if(id < 5, id + 2, 1)), 1F) AS embedding"
    )
    assert sorted(train_cells(StoredVectors.of(products, 2), 8).sizes) == [
        1,
        1,
        1,
        1,
        1,
        59_995,
    ]


def test_dense_near_duplicate_cluster_is_split_and_meets_recall_target(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 4))
    matrix[::3] = 1 + 1e-4 * matrix[::3]
    products = Vectors(np.arange(6000), matrix.astype(np.float32).astype(float))
    products_df = create_vector_df(spark, products.matrix)
    assert train_cells(StoredVectors.of(products_df, 4)).sizes.max() < 300
    hits = find_similar_products(products_df, 4).toPandas()
    distances = squared_distances(
        products.of(hits.product_id), products.of(hits.neighbour_id)
    )
    fifth_neighbour_distances = kth_distances(products.matrix, products.matrix, 6)[
        hits.product_id
    ]
    assert len(hits) == 5 * 6000
    assert (distances <= fifth_neighbour_distances + 1e-13).mean() >= 0.9


def test_numerically_indistinguishable_vectors_share_a_cell(spark):
    vectors = StoredVectors.of(
        create_vector_df(spark, np.array([[1, 1e-30], [1, 2e-30], [0, 1]])), 2
    )
    assert sorted(train_cells(vectors, 3).sizes) == [1, 2]


def test_rebuild_with_fewer_cells_removes_stale_cells(spark, small_tables, tmp_path):
    approximate.train_index_cells(spark, small_tables, str(tmp_path), cells=12)
    assignments = approximate.train_index_cells(
        spark, small_tables, str(tmp_path), cells=3
    ).toPandas()
    assert assignments.product_id.is_unique
    assert (
        assignments.groupby("cell").size().tolist()
        == CellIndex(spark, str(tmp_path)).cells().sizes.tolist()
    )
    assert set(assignments.cell) == {0, 1, 2}


def test_probing_all_cells_is_exact_and_single_probe_returns_k_hits(
    spark, small_tables, tmp_path
):
    queries = inputs.load_searchable_queries(spark, small_tables, 64)
    products = inputs.load_searchable_products(spark, small_tables, 64)
    index = CellIndex(spark, str(tmp_path))
    index.build(products, train_cells(products, 50))
    exact_hits = nearest(
        *inputs.load_vector_tables(spark, small_tables), ScoringConfig(64)
    )
    assert collect_sorted_rows(
        index.search(queries, probes=50).select(exact_hits.columns)
    ) == collect_sorted_rows(exact_hits)

    single_probe_hits = index.search(queries, probes=1).toPandas()
    assert (
        0
        < validate_hits_and_get_recall(
            single_probe_hits, "query_id", *load_nonzero_vectors(small_tables)
        )
        < 1
    )
    assert single_probe_hits.candidates.mean() < 15


def test_incremental_add_to_random_buckets_matches_full_build(spark, tmp_path):
    matrix = np.random.default_rng(0).normal(size=(300, 8))
    queries = create_vector_df(spark, matrix[::10]).withColumnRenamed(
        "product_id", "query_id"
    )
    full_index, incremental_index = (
        CellIndex(spark, str(tmp_path / name)) for name in ("whole", "grown")
    )
    full_index.build(
        StoredVectors.of(create_vector_df(spark, matrix), 8), random_cells(8, 64)
    )
    incremental_index.build(
        StoredVectors.of(create_vector_df(spark, matrix[:200]), 8), random_cells(8, 64)
    )
    incremental_index.add(create_vector_df(spark, matrix[150:], first_id=150))
    assert collect_sorted_rows(
        incremental_index.search(queries, probes=4)
    ) == collect_sorted_rows(full_index.search(queries, probes=4))


def test_quantized_codes_are_sixteen_bytes(spark, small_tables, tmp_path):
    index = CompressedIndex(spark, str(tmp_path))
    index.build(inputs.load_searchable_products(spark, small_tables, 64))
    assert collect_sorted_rows(index.codes().selectExpr("length(code)").distinct()) == [
        (16,)
    ]


@parametrize_datasets("tables", "learnable_tables")
def test_recall_curve_matches_reference_for_each_probe_count(spark, data_dir):
    queries, products = load_nonzero_vectors(data_dir)
    anchors = train_cells(
        inputs.load_searchable_products(spark, data_dir, 64), 32, tolerance=0.01
    ).anchors
    assigned_cells = np.argmin(
        [squared_distances(anchor, products.matrix) for anchor in anchors], axis=0
    )
    curve = (
        approximate.approx_recall_curve(spark, data_dir)
        .toPandas()
        .set_index("probes")
        .sort_index()
    )

    found_hits = np.zeros(len(curve))
    scored_share = np.zeros(len(curve))
    for query in queries.matrix:
        distances = squared_distances(query, products.matrix)
        cell_ranks = squared_distances(query, anchors).argsort().argsort()
        is_probed = cell_ranks[assigned_cells] < curve.index.to_numpy()[:, None]
        found_hits += np.minimum(
            (is_probed & (distances <= np.sort(distances)[4])).sum(axis=1), 5
        )
        scored_share += is_probed.mean(axis=1) / len(queries.ids)

    assert curve.index.tolist() == [1, 2, 4, 8, 16, 32]
    assert (curve.exact_hits == 5 * len(queries.ids)).all()
    assert curve.found_hits.tolist() == found_hits.tolist()
    np.testing.assert_allclose(curve.scored_share, scored_share)
    assert curve.recall[32] == curve.scored_share[32] == 1
    if len(products.ids) >= 1000:
        assert curve.recall[8] >= 0.9 and curve.scored_share[8] <= 0.5
