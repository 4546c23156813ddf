"""Single-machine NumPy reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from shelfscout.plans.catalog_sql import SEARCH_FRAME
from shelfscout.plans.inputs_sql import DOCUMENTS, PAIRS, VECTORS, statement
from tests.helpers import run_sql


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    matrix: np.ndarray

    def of(self, ids) -> np.ndarray:
        indices = pd.Index(self.ids).get_indexer(ids)
        assert (indices >= 0).all()
        return self.matrix[indices]

    def nonzero(self) -> Vectors:
        mask = self.matrix.any(axis=1)
        return Vectors(self.ids[mask], self.matrix[mask])


@dataclass(frozen=True)
class Pairs:
    rows: pd.DataFrame
    queries: np.ndarray
    products: np.ndarray

    @property
    def scores(self) -> np.ndarray:
        return self.rows.score.to_numpy()

    def where(self, mask) -> Pairs:
        mask = np.asarray(mask)
        return Pairs(self.rows[mask], self.queries[mask], self.products[mask])

    def buckets(self, count: int) -> np.ndarray:
        return np.array(
            [
                int(hashlib.md5(str(query_id).encode()).hexdigest()[:8], 16) % count
                for query_id in self.rows.query_id
            ]
        )

    def split(self) -> tuple[Pairs, Pairs]:
        is_train = self.buckets(10) < 8
        return self.where(is_train), self.where(~is_train)

    def cosines(self, matrix: np.ndarray | None = None) -> np.ndarray:
        matrix = np.eye(self.queries.shape[1]) if matrix is None else matrix
        return (
            l2_normalize(self.queries @ matrix) * l2_normalize(self.products @ matrix)
        ).sum(axis=1)

    def loss(self, matrix: np.ndarray | None = None) -> float:
        return float(((self.cosines(matrix) - self.scores) ** 2).mean())

    def features(self) -> np.ndarray:
        return l2_normalize(self.queries) * l2_normalize(self.products)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def squared_distances(query: np.ndarray, products: np.ndarray) -> np.ndarray:
    return ((products - query) ** 2).sum(axis=-1)


def kth_distances(queries: np.ndarray, products: np.ndarray, k: int) -> np.ndarray:
    squared_norms = (products**2).sum(axis=1)
    chunks = np.array_split(queries, len(queries) // 500 + 1)
    kth = [
        np.partition(squared_norms - 2 * chunk @ products.T, k - 1, axis=1)[:, k - 1]
        for chunk in chunks
    ]
    return np.concatenate(kth) + (queries**2).sum(axis=1)


def validate_hits_and_get_recall(
    hits: pd.DataFrame,
    query_col: str,
    queries: Vectors,
    products: Vectors,
    hit_col: str = "product_id",
) -> float:
    """Assert that each query has five correctly ranked hits with accurate distances, and return recall@5."""
    hits = hits.sort_values([query_col, "rank"], ignore_index=True)
    assert hits[query_col].tolist() == np.repeat(np.sort(queries.ids), 5).tolist()
    assert hits["rank"].tolist() == [1, 2, 3, 4, 5] * len(queries.ids)
    assert not hits.duplicated([query_col, hit_col]).any()
    assert hits.sort_values(
        [query_col, "distance", hit_col]
    ).index.is_monotonic_increasing
    np.testing.assert_allclose(
        hits.distance,
        squared_distances(queries.of(hits[query_col]), products.of(hits[hit_col])),
        atol=1e-12,
    )
    includes_self_match = queries is products
    fifth_distances = kth_distances(
        queries.of(np.sort(queries.ids)), products.matrix, 5 + includes_self_match
    )
    return (hits.distance <= np.repeat(fifth_distances, 5) + 1e-9).mean()


@cache
def stored_vectors(data_dir: str, side: str) -> Vectors:
    rows = run_sql(
        data_dir, statement(VECTORS, f"SELECT * FROM usable_{side} ORDER BY 1")
    ).to_pandas()
    return Vectors(rows[f"{side}_id"].to_numpy(), np.stack(rows.embedding))


@cache
def vector_pairs(data_dir: str) -> Pairs:
    rows = run_sql(data_dir, statement(PAIRS, "SELECT * FROM pairs")).to_pandas()
    return Pairs(
        rows,
        stored_vectors(data_dir, "query").of(rows.query_id),
        stored_vectors(data_dir, "product").of(rows.product_id),
    )


@cache
def base_weights(data_dir: str) -> dict[str, np.ndarray]:
    rows = run_sql(
        data_dir, "SELECT token, base_vector::DOUBLE[] AS vector FROM token_vectors"
    ).to_pandas()
    return dict(zip(rows.token, rows.vector))


def words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def encode(texts, weights: dict[str, np.ndarray]) -> np.ndarray:
    zero = np.zeros(len(next(iter(weights.values()))))
    sums = {
        text: sum((weights.get(word, zero) for word in words(text)), zero)
        for text in set(texts)
    }
    return l2_normalize(np.stack([sums[text] for text in texts]))


@cache
def graded_texts(data_dir: str) -> pd.DataFrame:
    return run_sql(
        data_dir,
        f"FROM ({SEARCH_FRAME}) WHERE query IS NOT NULL AND product_text IS NOT NULL",
    ).to_pandas()


def load_text_pairs(data_dir: str, weights: dict[str, np.ndarray]) -> Pairs:
    rows = graded_texts(data_dir)
    return Pairs(
        rows, encode(rows["query"], weights), encode(rows.product_text, weights)
    )


def encode_documents(data_dir: str) -> Vectors:
    rows = run_sql(
        data_dir, statement(DOCUMENTS, "SELECT * FROM product_documents")
    ).to_pandas()
    return Vectors(
        rows.product_id.to_numpy(), encode(rows.product_text, base_weights(data_dir))
    )


def encode_requests(data_dir: str) -> Vectors:
    rows = run_sql(
        data_dir,
        "SELECT DISTINCT request_id, query FROM search_requests WHERE query IS NOT NULL",
    ).to_pandas()
    return Vectors(
        rows.request_id.to_numpy(), encode(rows["query"], base_weights(data_dir))
    )
