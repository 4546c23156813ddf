"""Schemas, readers and writers for a catalogue's Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscout.sources import files
from shelfscout.sources.ledger import CommitLog
from shelfscout.workspace import generate_unique_id

# Embedding dimension of the product_vectors and query_vectors source tables.
SOURCE_EMBEDDING_DIM = 64

SCHEMAS = {
    "products": (
        "product_id bigint, product_name string, product_class string, category_hierarchy string, "
        "product_description string, product_features string, "
        "rating_count float, average_rating float, review_count float"
    ),
    "search_queries": "query_id bigint, query string, query_class string",
    "judgments": "id bigint, query_id bigint, product_id bigint, label string",
    "feed_lines": "file_id bigint, line_no bigint, file_name string, line_text string",
    "product_vectors": "product_id bigint, embedding array<float>",
    "query_vectors": "query_id bigint, embedding array<float>",
    "token_vectors": "token string, base_vector array<float>, alt_vector array<float>",
    "dimension_weights": "dim_no bigint, weight double",
    "product_updates": (
        "update_id bigint, product_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
        "withdrawn boolean, product_name string, product_description string"
    ),
    "search_requests": "request_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz, query string",
}


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise MissingTableError(
            f"The table '{name}' is not stored at {path}. Load it first."
        )
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def store_table(
    df: DataFrame, data_dir: str, name: str, overwrite: bool = False
) -> DataFrame:
    """Write ``df`` as a table and read it back. Fails if the table exists, unless ``overwrite`` is set."""
    path = table_path(data_dir, name)
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Commit ``df`` as a new version of a job's output table and read it back.

    Earlier versions are retained, so the job can be rerun and readers never see a partial write.
    """
    spark = df.sparkSession
    version_id = generate_unique_id()
    df.write.partitionBy(*partition_by).parquet(f"{folder}/{name}/{version_id}")
    CommitLog(spark, f"{folder}/{name}/editions").append(
        {"edition": version_id, "schema": df.schema.toNullable().toDDL()}
    )
    return load_published_table(spark, folder, name)


def load_published_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest version written by ``publish_table``, or raise FileNotFoundError if there is none."""
    record = CommitLog(spark, f"{folder}/{name}/editions").newest()
    return spark.read.schema(record["schema"]).parquet(
        f"{folder}/{name}/{record['edition']}"
    )
