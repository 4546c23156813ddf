"""Tests for cross-polytope LSH nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfscout.llm import jobs
from shelfscout.llm.cross_polytope import CrossPolytopes, hadamard
from shelfscout.llm.neighbour_search import PolytopeIndex
from shelfscout.sources.tables import table_path
from tests.brute_force import l2_normalize
from tests.helpers import frame, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def as_queries(vectors):
    return vectors.withColumnRenamed("vec_id", "query_id")


def validate_hits_and_get_recall(
    hits: pd.DataFrame, matrix: np.ndarray, query_ids: np.ndarray, k: int
) -> float:
    """Assert that each query has ``k`` distinct non-self hits with correct ranks and scores, and return recall@k."""
    hits = hits.sort_values(
        ["query_id", "score", "vec_id"], ascending=[True, False, True]
    )
    assert hits.query_id.tolist() == query_ids.repeat(k).tolist()
    assert hits["rank"].tolist() == list(range(1, k + 1)) * len(query_ids)
    assert (
        not hits.duplicated(["query_id", "vec_id"]).any()
        and (hits.query_id != hits.vec_id).all()
    )
    np.testing.assert_allclose(
        hits.score, (matrix[hits.query_id] * matrix[hits.vec_id]).sum(axis=1), atol=1e-9
    )
    scores = matrix[query_ids] @ matrix.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    return (hits.score >= np.sort(scores)[:, -k].repeat(k) - 1e-9).mean()


def test_fast_transform_matches_hadamard_matrix():
    signs = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    np.testing.assert_allclose(hadamard(np.eye(16)), signs / 4)


@pytest.mark.parametrize(("width", "bits"), [(1, 4), (5, 4), (5, 7), (64, 9)])
def test_probes_start_at_query_bucket_and_cover_all_buckets(width, bits):
    family = CrossPolytopes(width, 3, bits)
    unit_vectors = l2_normalize(np.random.default_rng(0).normal(size=(20, width)))
    probes = family.probes(unit_vectors, 1 << bits)
    assert (probes[:, :, 0] == family.buckets(unit_vectors)).all()
    assert (np.sort(probes.reshape(20, -1)) == np.arange(3 << bits)).all()
    assert (family.probes(unit_vectors, 5) == probes[:, :, :5]).all()


def test_job_achieves_90_percent_recall(spark, tables):
    embeddings = pq.read_table(table_path(tables, "embeddings")).sort_by("vec_id")
    matrix = np.array(embeddings["embedding"].to_pylist())
    hits = jobs.nearest_embeddings(spark, tables).toPandas()
    assert (
        validate_hits_and_get_recall(hits, matrix, np.arange(0, len(matrix), 20), 20)
        >= 0.9
    )


def test_recall_holds_out_of_sample_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(60, 24)).repeat(100, axis=0) + 0.5 * rng.normal(
        size=(6000, 24)
    )
    matrix = (
        (matrix * rng.lognormal(0, 0.3, (6000, 1))).astype(np.float32).astype(float)
    )
    matrix[::3] = matrix[0]
    vectors = frame(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    index = PolytopeIndex.build(vectors, bucket_rows=16, tile_rows=500)
    queries = as_queries(vectors.where("vec_id % 10 = 0"))
    num_probes = index.probes_for_recall(queries, 10, recall=0.96, sample_queries=150)
    assert (
        validate_hits_and_get_recall(
            index.search(queries, 10, num_probes).toPandas(),
            matrix,
            np.arange(0, 6000, 10),
            10,
        )
        >= 0.9
    )
    assert num_probes * index.family.tables <= (1 << index.family.bits) / 4


def test_excess_duplicate_vectors_are_pruned_without_losing_hits(spark):
    matrix = np.random.default_rng(0).integers(1, 9, (600, 6)).astype(float)
    matrix[::3] = 7
    vectors = frame(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist()))[::-1])
    index = PolytopeIndex.build(vectors, tile_rows=150)
    candidate_ids = sorted(index.for_top(4).rows.toPandas().vec_id)
    assert candidate_ids == [
        vec_id for vec_id in range(600) if vec_id % 3 or vec_id < 15
    ]

    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    hits = (
        index.search_exactly(as_queries(vectors), 4)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    assert (
        hits.vec_id.tolist()
        == np.argsort(-scores, kind="stable")[:, :4].ravel().tolist()
    )


def test_reloaded_index_returns_same_hits(spark, tmp_path):
    vectors = frame(
        spark,
        VECTORS_SCHEMA,
        list(enumerate(np.random.default_rng(0).normal(size=(300, 8)).tolist())),
    )
    index = PolytopeIndex.build(vectors, tables=2, seed=7)
    queries = as_queries(vectors.where("vec_id < 10"))
    with pytest.raises(FileNotFoundError):
        PolytopeIndex.open(spark, str(tmp_path))
    index.save(str(tmp_path))
    hits = collect_sorted_rows(
        PolytopeIndex.open(spark, str(tmp_path)).search(queries, 3, probes=1)
    )
    assert len(hits) == 30 and hits == collect_sorted_rows(
        index.search(queries, 3, probes=1)
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (4, [-1.0, 0.5]),
        (4, [-1.0, 0.5]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(
        [
            None,
            [],
            [0.0, 0.0],
            [1.0, None],
            [1.0, math.nan],
            [1.0, math.inf],
            [1.0, 1.0, 1.0],
        ],
        10,
    )
    vectors = frame(spark, VECTORS_SCHEMA, rows).withColumns(
        {"buckets": F.lit("clash"), "score": F.lit(1)}
    )
    hits = PolytopeIndex.build(vectors).search(
        as_queries(vectors.where("vec_id NOT IN (2, 3)")), k=5, probes=1
    )
    assert collect_sorted_rows(hits) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (1, 3, 4, -1),
        (4, 1, 1, -1),
        (4, 2, 2, -2),
        (4, 3, 3, -2),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])]], ids=["no vector", "only the query"]
)
def test_search_without_candidates_returns_no_hits(spark, rows):
    vectors = frame(spark, VECTORS_SCHEMA, rows)
    assert PolytopeIndex.build(vectors).search(as_queries(vectors), 3).collect() == []
