"""Encode text as embeddings, and validate and compare precomputed embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.encoders import HashingEncoder, SentenceModelEncoder, load_encoder
from shelfscout.encoders.hashing import BUCKETS
from shelfscout.functions.text import product_text
from shelfscout.functions.vectors import norm, normalize
from shelfscout.operators.pairs import compute_similarities
from shelfscout.operators.vocabulary import unknown_tokens
from shelfscout.plans import inputs
from shelfscout.sources.tables import load_table, load_tables
from shelfscout.workspace import resolve_output_dir


def encode_texts(
    spark: SparkSession, data_dir: str, encoder_path: str | None = None
) -> DataFrame:
    """Encode each distinct query and product text once, and count its in-vocabulary tokens.

    ``encoder_path`` points to a saved token-vector encoder. By default the alternative encoder is saved and used.
    """
    if encoder_path is None:
        encoder_path = resolve_output_dir(spark, None)
        inputs.load_token_encoder(spark, data_dir, "alt_vector").save(
            spark, encoder_path
        )
    return _cast_embedding_to_float(
        load_encoder(spark, encoder_path).encode_with_counts(
            _distinct_texts(spark, data_dir), "text"
        )
    )


def encode_sentence_model(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    """Encode each distinct query and product text as a whole, using the ONNX sentence model at ``model_path``."""
    return _cast_embedding_to_float(
        SentenceModelEncoder(spark, model_path).encode_distinct(
            _distinct_texts(spark, data_dir), "text"
        )
    )


def encode_hashed(
    spark: SparkSession, data_dir: str, buckets: int = BUCKETS
) -> DataFrame:
    """Encode documents by feature hashing, returning one row per document and bucket with its signed token count.

    ``unit_weight`` is the L2-normalized count. A zero vector produces a single row of zeros.
    """
    bucket_sums = HashingEncoder(buckets).bucket_sums("product_text")
    return (
        inputs.documents(spark, data_dir)
        .select("product_id", bucket_sums.alias("sums"))
        .select(
            "product_id",
            "sums.weights",
            "sums.norm",
            F.posexplode_outer("sums.buckets").alias("place", "bucket"),
        )
        .selectExpr(
            "product_id",
            "bucket",
            "bigint(weights[place]) AS weight",
            "weights[place] / norm AS unit_weight",
        )
        .fillna(0)
    )


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize the product vectors so distance and cosine give the same ranking. Invalid vectors yield nulls."""
    vectors = load_table(spark, data_dir, "product_vectors")
    return vectors.select(
        "product_id",
        norm("embedding").alias("norm"),
        normalize("embedding").alias("unit_vector"),
    )


def pair_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity, dot product and squared distance of each judgment's query and product vectors."""
    return compute_similarities(
        load_table(spark, data_dir, "judgments"),
        *inputs.load_vector_tables(spark, data_dir),
    )


def vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-vocabulary tokens in documents and requests, with counts of requests that have no known token."""
    requests, vocabulary = load_tables(
        spark, data_dir, "search_requests", "token_vectors"
    )
    return unknown_tokens(inputs.documents(spark, data_dir), requests, vocabulary)


def _distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    products, queries = load_tables(spark, data_dir, "products", "search_queries")
    return (
        products.select(product_text())
        .union(queries.select("query"))
        .toDF("text")
        .dropna()
        .distinct()
    )


def _cast_embedding_to_float(df: DataFrame) -> DataFrame:
    return df.withColumn("embedding", F.col("embedding").cast("array<float>"))
