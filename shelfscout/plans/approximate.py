"""Approximate nearest neighbour (ANN) indexing and search jobs that trade a little recall for much less compute."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscout.operators import approximate
from shelfscout.operators.cell_index import CellIndex
from shelfscout.operators.cell_tree import DEFAULT_REACH, DEFAULT_TEXT_REACH, CellTree
from shelfscout.operators.cells import random_cells, train_cells
from shelfscout.operators.clustering import LAYOUT_TOLERANCE
from shelfscout.operators.neighbours import TOP_K
from shelfscout.operators.quantization import CompressedIndex
from shelfscout.plans import inputs
from shelfscout.sources.tables import SOURCE_EMBEDDING_DIM, load_table
from shelfscout.workspace import resolve_output_dir


def train_index_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cells: int = 32,
    seed: int = 0,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Cluster the product vectors to convergence, write the index, and return each product's cell and distance."""
    products = inputs.load_searchable_products(spark, data_dir, width)
    index = CellIndex(spark, resolve_output_dir(spark, output_dir))
    index.build(products, train_cells(products, cells, seed))
    return index.vectors().select("product_id", "cell", "distance")


def knn_cells_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    probes: int | None = None,
    reach: float = DEFAULT_REACH,
    tolerance: float = LAYOUT_TOLERANCE,
    k: int = TOP_K,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Train and write a cell index, then search the cells within ``reach`` of each query, or its top ``probes``."""
    path = resolve_output_dir(spark, output_dir)
    CellTree(spark, path).build(
        inputs.load_searchable_products(spark, data_dir, width), tolerance=tolerance
    )
    hits = CellTree(spark, path).search(
        load_table(spark, data_dir, "query_vectors"), k, reach, probes
    )
    return hits.selectExpr(
        "query_id", "rank", "product_id", "distance", "int(cell) AS cell", "candidates"
    )


def knn_projection_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    planned_products: int | None = None,
    k: int = TOP_K,
    seed: int = 0,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Build and search a random projection index, which accepts new products without retraining.

    The index is sized for N = ``planned_products``, which defaults to the current product count. It has 16 sqrt(N)
    buckets, and a query probes the nearest until they contain 2.75 N^(2/3) candidates: about 28% of a thousand
    products, or 3% of a million.
    """
    products = inputs.load_searchable_products(spark, data_dir, width)
    num_products = planned_products or len(products)
    index = CellIndex(spark, resolve_output_dir(spark, output_dir))
    index.build(
        products, random_cells(width, max(16 * math.isqrt(num_products), 4096), seed)
    )
    queries = inputs.load_searchable_queries(spark, data_dir, width)
    hits = index.search(
        queries,
        k,
        min_candidates=max(math.ceil(2.75 * num_products ** (2 / 3)), 50 * k),
    )
    return hits.select("query_id", "rank", "product_id", "distance", "candidates")


def knn_compressed_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_K,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Retrieve candidates for each query using 16-byte quantized codes, then rerank them with the full vectors."""
    products = inputs.load_searchable_products(spark, data_dir, width)
    index = CompressedIndex(spark, resolve_output_dir(spark, output_dir))
    index.build(products)
    return index.search(*inputs.load_vector_tables(spark, data_dir), k)


def batch_search_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    reach: float = DEFAULT_TEXT_REACH,
) -> DataFrame:
    """Run all search requests from raw text, scoring each only against the documents in nearby cells."""
    requests = load_table(spark, data_dir, "search_requests")
    documents = inputs.documents(spark, data_dir)
    encoder = inputs.load_token_encoder(spark, data_dir)
    return approximate.answer_requests_approximately(
        requests, documents, encoder, k, reach
    )


def similar_products(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    reach: float = DEFAULT_REACH,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Precompute each product's nearest neighbours for "similar items" recommendations."""
    return approximate.find_similar_products(
        load_table(spark, data_dir, "product_vectors"), width, k, reach
    )


def approx_recall_curve(
    spark: SparkSession,
    data_dir: str,
    cells: int = 32,
    probes: Sequence[int] = (1, 2, 4, 8, 16, 32),
    tolerance: float = 0.01,
    k: int = TOP_K,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Measure recall and search cost at each probe count, to help tune ``probes``."""
    products = inputs.load_searchable_products(spark, data_dir, width)
    layout = train_cells(products, cells, tolerance=tolerance)
    return approximate.recall_curve(
        inputs.load_searchable_queries(spark, data_dir, width),
        products,
        layout,
        probes,
        k,
    )
