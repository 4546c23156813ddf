"""Prepare the stored catalogue for indexing, evaluation and training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.functions.grades import label_score, query_split
from shelfscout.operators import catalog
from shelfscout.operators.batching import (
    TRAINING_BATCH_SIZE,
    shuffled_pair_batches,
    with_batch_no,
)
from shelfscout.plans import inputs
from shelfscout.sources.tables import load_table, publish_table
from shelfscout.workspace import resolve_output_dir


def catalog_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null keys, duplicate keys and orphan records that make catalogue joins drop or duplicate rows."""
    return catalog.check_integrity(*inputs.load_graded_tables(spark, data_dir))


def search_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join products, judgments and queries into graded rows of query, product text and score."""
    return catalog.graded_rows(*inputs.load_graded_tables(spark, data_dir))


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one searchable document per product with its judgment count. Dropped rows are logged."""
    products, queries, judgments = inputs.load_graded_tables(spark, data_dir)
    catalog.log_dropped_rows(products)
    return catalog.with_judgment_counts(catalog.documents(products), queries, judgments)


def training_batches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = TRAINING_BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return one epoch of labelled [query, product text] training examples in shuffled batches."""
    pairs = shuffled_pair_batches(
        inputs.load_text_pairs(spark, data_dir), batch_size, seed
    )
    texts = F.array("query", "product_text").alias("texts")
    return pairs.select(
        "query_id", "product_id", texts, F.col("score").alias("label"), "batch_no"
    )


def train_holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the judgments partitioned by train/holdout split, and return summary statistics per query.

    Splitting by query prevents holdout queries from leaking into the training data.
    """
    judgments = load_table(spark, data_dir, "judgments").where("query_id IS NOT NULL")
    split_judgments = judgments.withColumn("split", query_split())
    published = publish_table(
        split_judgments,
        resolve_output_dir(spark, output_dir),
        "split_judgments",
        partition_by=["split"],
    )
    return published.groupBy("query_id", "split").agg(
        F.count("*").alias("judged_rows"),
        F.count_distinct("product_id").alias("products"),
        F.avg(label_score()).alias("mean_score"),
    )


def insert_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 100
) -> DataFrame:
    """Plan a bulk insert in batches of ``batch_size`` documents, and return each batch's id range and size."""
    text_lengths = inputs.documents(spark, data_dir).selectExpr(
        "product_id", "length(product_text) AS characters"
    )
    return (
        with_batch_no(text_lengths, ["product_id"], batch_size)
        .groupBy("batch_no")
        .agg(
            F.count("*").alias("documents"),
            F.min("product_id").alias("first_product_id"),
            F.max("product_id").alias("last_product_id"),
            F.sum("characters").alias("characters"),
        )
    )
