"""Shared loaders that derive job inputs from the source tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfscout.encoders import TokenVectorEncoder
from shelfscout.functions.grades import query_split
from shelfscout.functions.vectors import is_searchable
from shelfscout.operators import catalog, pairs
from shelfscout.operators.pairs import JudgedPairs
from shelfscout.operators.stored_vectors import StoredVectors
from shelfscout.sources.tables import load_table, load_tables
from shelfscout.tuning.reweighting import weights_to_factors


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.documents(load_table(spark, data_dir, "products"))


def query_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.query_texts(load_table(spark, data_dir, "search_queries"))


def load_token_encoder(
    spark: SparkSession, data_dir: str, vector_col: str = "base_vector"
) -> TokenVectorEncoder:
    return TokenVectorEncoder.from_table(
        load_table(spark, data_dir, "token_vectors"), vector_col
    )


def load_token_encoders(
    spark: SparkSession, data_dir: str
) -> dict[str, TokenVectorEncoder]:
    """Load the base and alternative encoders, keyed by name."""
    return {
        name: load_token_encoder(spark, data_dir, f"{name}_vector")
        for name in ("base", "alt")
    }


def load_graded_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the product, query and judgment tables."""
    return load_tables(spark, data_dir, "products", "search_queries", "judgments")


def load_vector_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the query and product vector tables without filtering."""
    return load_tables(spark, data_dir, "query_vectors", "product_vectors")


def load_searchable_queries(
    spark: SparkSession, data_dir: str, width: int
) -> DataFrame:
    """Load the valid, non-zero query vectors."""
    return load_table(spark, data_dir, "query_vectors").where(
        is_searchable("embedding", width)
    )


def load_searchable_products(
    spark: SparkSession, data_dir: str, width: int
) -> StoredVectors:
    """Load the valid, non-zero product vectors, prepared for repeated scans during an index build."""
    return StoredVectors.of(load_table(spark, data_dir, "product_vectors"), width)


def load_text_pairs(spark: SparkSession, data_dir: str) -> JudgedPairs:
    return pairs.text_pairs(*load_graded_tables(spark, data_dir))


def load_vector_pairs(
    spark: SparkSession, data_dir: str, width: int, split: str | None = None
) -> JudgedPairs:
    """Load judgments with valid query and product vectors, optionally filtered to one query ``split``."""
    queries, products = load_vector_tables(spark, data_dir)
    queries = queries.where(query_split() == split) if split else queries
    return pairs.vector_pairs(
        load_table(spark, data_dir, "judgments"), queries, products, width
    )


def load_scale_factors(spark: SparkSession, data_dir: str, width: int) -> np.ndarray:
    return weights_to_factors(load_table(spark, data_dir, "dimension_weights"), width)
