"""Exact search jobs over text and precomputed embeddings.

Ties are always broken by ascending product_id. Invalid and zero vectors are excluded from both queries and results.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from shelfscout.bounded import create_local_dataframe
from shelfscout.encoders import HashingEncoder
from shelfscout.model import ProductSearch
from shelfscout.operators import search
from shelfscout.operators.catalog import get_latest_updates, distinct_requests
from shelfscout.operators.history import listing_history, replay_requests
from shelfscout.operators.neighbours import (
    TOP_K,
    nearest,
    nearest_by_metrics,
    within_radius,
)
from shelfscout.operators.scoring import ScoringConfig
from shelfscout.operators.search import ProductFilter
from shelfscout.plans import inputs
from shelfscout.sources.tables import SOURCE_EMBEDDING_DIM, load_table, load_tables
from shelfscout.workspace import resolve_output_dir

_HIT_COLUMNS = ["query_id", "rank", "product_id", "distance"]


def batch_search(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Return the nearest products for each search request, with their texts and the distance as ``score``.

    ``model_dir`` contains a saved encoder and index. If omitted, a model is built from the catalog first.
    """
    requests = distinct_requests(load_table(spark, data_dir, "search_requests"))
    return _model(spark, data_dir, model_dir).predict(requests, k).drop("query")


def single_query_search(
    spark: SparkSession,
    data_dir: str,
    query: str = "Navy velvet couch",
    model_dir: str | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Return the nearest products for one text query, using the model in ``model_dir`` or building a new one."""
    request = create_local_dataframe(spark, "query string", {"query": [query]})
    return (
        _model(spark, data_dir, model_dir)
        .predict(request, k)
        .drop("query")
        .orderBy("rank")
        .limit(k)
    )


def knn_squared_distance(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Return the ``k`` nearest products for each query vector by squared Euclidean distance."""
    return nearest(*inputs.load_vector_tables(spark, data_dir), ScoringConfig(width), k)


def knn_cosine_and_dot(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Return the top ``k`` products by cosine similarity and by dot product, which differ for unnormalized vectors."""
    hits = nearest_by_metrics(
        *inputs.load_vector_tables(spark, data_dir), width, ("cosine", "dot"), k
    )
    return hits.selectExpr(
        "metric", "query_id", "rank", "product_id", "value AS similarity"
    )


def search_hashed_text(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Run lexical search over the catalog using the hashing encoder, which needs no trained model."""
    queries = inputs.query_texts(spark, data_dir)
    documents = inputs.documents(spark, data_dir)
    return search.lexical_hits(queries, documents, HashingEncoder(), k)


def search_hybrid(
    spark: SparkSession, data_dir: str, k: int = TOP_K, list_length: int = 20
) -> DataFrame:
    """Fuse each query's lexical and semantic rankings to recover results that either method alone would miss."""
    queries = inputs.query_texts(spark, data_dir)
    documents = inputs.documents(spark, data_dir)
    rankings = {
        "lexical": search.lexical_hits(
            queries, documents, HashingEncoder(), list_length
        ),
        "semantic": search.semantic_hits(
            queries, documents, inputs.load_token_encoder(spark, data_dir), list_length
        ),
    }
    fused = search.fuse_rankings(rankings, queries.columns, k)
    return fused.select(
        "query_id",
        "query",
        "rank",
        "product_id",
        "fused",
        "lexical_rank",
        "semantic_rank",
    )


def search_within_class(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Search only the products whose class matches the query class."""
    query_vectors, product_vectors = inputs.load_vector_tables(spark, data_dir)
    queries, products = load_tables(spark, data_dir, "search_queries", "products")
    return search.nearest_in_class(
        query_vectors, queries, product_vectors, products, width, k
    ).select(*_HIT_COLUMNS)


def search_filtered(
    spark: SparkSession,
    data_dir: str,
    min_rating: float | None = 4,
    min_rating_count: float | None = 10,
    features: Mapping[str, str] = MappingProxyType({"material": "oak"}),
    k: int = TOP_K,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Search only the products that match the rating and feature filters."""
    queries, products = inputs.load_vector_tables(spark, data_dir)
    product_filter = ProductFilter(min_rating, min_rating_count, features)
    return nearest(
        queries,
        product_filter.apply(products, load_table(spark, data_dir, "products")),
        ScoringConfig(width),
        k,
    )


def search_radius(
    spark: SparkSession,
    data_dir: str,
    radius: float = 0.8,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Rank all products within squared distance ``radius`` of each query, with no result limit."""
    hits = within_radius(
        *inputs.load_vector_tables(spark, data_dir), ScoringConfig(width), radius
    )
    return hits.select("query_id", "product_id", "rank", "distance")


def search_collapse_copies(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Deduplicate products with identical vectors into one hit with a count, so duplicates cannot fill the results."""
    queries, products = inputs.load_vector_tables(spark, data_dir)
    return nearest(
        queries,
        search.deduplicate_embeddings(products),
        ScoringConfig(width),
        k,
        carry=["copies"],
    )


def search_diversified(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Greedily select results that are similar to the query and dissimilar to those already selected."""
    return search.diversified_hits(
        *inputs.load_vector_tables(spark, data_dir), width, k
    )


def search_results_refresh(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Preview which products enter, leave or change rank in each query's results after merging the listing updates."""
    changes = get_latest_updates(load_table(spark, data_dir, "product_updates"))
    queries = inputs.query_texts(spark, data_dir)
    documents = inputs.documents(spark, data_dir)
    return search.compute_rank_changes(
        queries, documents, changes, inputs.load_token_encoder(spark, data_dir), k
    )


def product_exposure(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Count impressions per product across all requests, including products with no impressions."""
    requests = load_table(spark, data_dir, "search_requests")
    return search.compute_exposure(
        requests,
        inputs.documents(spark, data_dir),
        inputs.load_token_encoder(spark, data_dir),
        k,
    )


def search_history_replay(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Reconstruct point-in-time results for each request using the listings indexed when it arrived."""
    requests, updates = load_tables(
        spark, data_dir, "search_requests", "product_updates"
    )
    history = listing_history(inputs.documents(spark, data_dir), updates)
    return replay_requests(
        requests, history, inputs.load_token_encoder(spark, data_dir), k
    )


def _model(spark: SparkSession, data_dir: str, model_dir: str | None) -> ProductSearch:
    if model_dir:
        return ProductSearch.load(spark, model_dir)
    documents = inputs.documents(spark, data_dir)
    encoder = inputs.load_token_encoder(spark, data_dir)
    return ProductSearch.build(documents, encoder, resolve_output_dir(spark, None))
