"""Evaluate embeddings, encoders and search results against relevance judgments.

Unless a job states otherwise, each judgment row with valid query and product vectors counts as one pair,
and cosine similarity with a zero vector is 0. Undefined metrics are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscout.encoders import HashingEncoder
from shelfscout.operators import evaluation, ranking
from shelfscout.operators.neighbours import TOP_K, nearest
from shelfscout.operators.pairs import aggregate_pair_grades, vector_pairs, with_cosines
from shelfscout.operators.scoring import ScoringConfig
from shelfscout.operators.search import lexical_hits, semantic_hits
from shelfscout.plans import inputs
from shelfscout.sources.index import BASE
from shelfscout.sources.metrics_log import MetricsLog
from shelfscout.sources.tables import SOURCE_EMBEDDING_DIM, load_table, load_tables
from shelfscout.workspace import resolve_output_dir


def evaluate_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Log the judged pairs' mean cosine similarity and cosine-grade correlation, and return this run's metrics."""
    metrics = evaluation.agreement_by_variant(
        _pairs(spark, data_dir, width), {BASE: evaluation.COSINE_MOMENTS}
    )
    log = MetricsLog(spark, f"{resolve_output_dir(spark, output_dir)}/metrics")
    return log.read(log.append(metrics)).select(
        "metric", "metric_value", "pairs", "variant", "run_id"
    )


def metrics_by_query(
    spark: SparkSession, data_dir: str, width: int = SOURCE_EMBEDDING_DIM
) -> DataFrame:
    """Compute quality metrics and loss per query to identify where the embeddings perform poorly."""
    metrics = evaluation.agreement_by_query(_pairs(spark, data_dir, width))
    return metrics.select(
        "query_id", "pairs", "cos_sim", "mean_score", "loss", "corr_coef"
    )


def metrics_by_category(
    spark: SparkSession, data_dir: str, width: int = SOURCE_EMBEDDING_DIM
) -> DataFrame:
    """Compute quality metrics at every level of the category hierarchy."""
    metrics = evaluation.agreement_by_category(
        _pairs(spark, data_dir, width), load_table(spark, data_dir, "products")
    )
    return metrics.select("path", "depth", "pairs", "products", "cos_sim", "corr_coef")


def rank_correlation(
    spark: SparkSession, data_dir: str, width: int = SOURCE_EMBEDDING_DIM
) -> DataFrame:
    """Measure scale-invariant agreement between cosine similarity and grade using Spearman's rho and AUC."""
    return evaluation.rank_agreement(_pairs(spark, data_dir, width))


def cutoff_curve(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = range(5, 100, 5),
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Compute precision and recall at each cosine threshold to help choose a minimum similarity for results."""
    return evaluation.precision_by_cutoff(_pairs(spark, data_dir, width), percents)


def cosine_quantiles_by_grade(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Compute approximate cosine similarity quantiles per grade to show how much the distributions overlap."""
    return evaluation.cosine_quantiles(_pairs(spark, data_dir, width), percents)


def ranking_quality(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Compute precision, recall, reciprocal rank and NDCG for each query's exact search results."""
    hits = nearest(*inputs.load_vector_tables(spark, data_dir), ScoringConfig(width), k)
    query_ids = inputs.load_searchable_queries(spark, data_dir, width).select(
        "query_id"
    )
    return ranking.ranking_metrics_by_query(
        query_ids,
        hits,
        aggregate_pair_grades(load_table(spark, data_dir, "judgments")),
        k,
    )


def text_search_quality(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Compare the top-k ranking quality of lexical search and of semantic search with each text encoder.

    An encoder whose similarities correlate well with grades overall can still rank irrelevant products first.
    """
    queries = inputs.query_texts(spark, data_dir)
    documents = inputs.documents(spark, data_dir)
    rankings = {"hashing": lexical_hits(queries, documents, HashingEncoder(), k)}
    for name, encoder in inputs.load_token_encoders(spark, data_dir).items():
        rankings[name] = semantic_hits(queries, documents, encoder, k)
    return ranking.ranking_metrics_by_method(
        queries,
        rankings,
        aggregate_pair_grades(load_table(spark, data_dir, "judgments")),
        k,
    )


def unjudged_top_hits(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return text search hits that have no judgment. Ranking metrics treat them as irrelevant until judged."""
    documents = inputs.documents(spark, data_dir)
    hits = semantic_hits(
        inputs.query_texts(spark, data_dir),
        documents,
        inputs.load_token_encoder(spark, data_dir),
        k,
    )
    unjudged = ranking.unjudged_hits(
        hits, load_table(spark, data_dir, "judgments"), documents
    )
    return unjudged.select(
        "query_id", "query", "rank", "product_id", "product_name", "product_text"
    )


def judged_average_precision(
    spark: SparkSession, data_dir: str, width: int = SOURCE_EMBEDDING_DIM
) -> DataFrame:
    """Compute average precision per query over all distinct judged products, ranked by cosine similarity."""
    return ranking.average_precision(_graded_cosines(spark, data_dir, width))


def worst_pairs(
    spark: SparkSession,
    data_dir: str,
    count: int = 100,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Return the pairs with the largest gap between cosine similarity and grade, with their texts for review."""
    products, queries = load_tables(spark, data_dir, "products", "search_queries")
    return ranking.largest_disagreements(
        _graded_cosines(spark, data_dir, width), products, queries, count
    )


def encoder_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the base and alternative text encoders on the same judged text pairs."""
    encoders = inputs.load_token_encoders(spark, data_dir)
    metrics = evaluation.agreement_by_encoder(
        inputs.load_text_pairs(spark, data_dir), encoders
    )
    return metrics.select("encoder", "pairs", "zero_pairs", "cos_sim", "corr_coef")


def judgment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return query-product pairs with conflicting judgments. No model can match all of their grades."""
    return evaluation.conflicting_judgments(load_table(spark, data_dir, "judgments"))


def _pairs(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    return with_cosines(inputs.load_vector_pairs(spark, data_dir, width), width)


def _graded_cosines(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    judgments = load_table(spark, data_dir, "judgments")
    vectors = inputs.load_vector_tables(spark, data_dir)
    return with_cosines(
        vector_pairs(judgments, *vectors, width, distinct=True, nonzero=True), width
    )
