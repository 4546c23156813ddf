"""Replay stored tables through the streaming jobs in several micro-batches, with one stop and restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscout.model import ProductSearch
from shelfscout.operators.indexing import append_documents
from shelfscout.plans import inputs
from shelfscout.plans.indexing import DOCUMENT_COLUMNS
from shelfscout.sources.delimited import LABELS
from shelfscout.sources.index import VectorIndex
from shelfscout.sources.tables import SOURCE_EMBEDDING_DIM, load_table
from shelfscout.streaming.labels import JudgmentMetricsJob, LabelIngestJob
from shelfscout.streaming.listings import IndexUpsertJob
from shelfscout.streaming.replay import replay_files, replay_rows
from shelfscout.streaming.requests import SearchRequestJob, SearchHealthJob
from shelfscout.workspace import resolve_output_dir


def stream_search_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process each incoming search request exactly once and return the results table."""
    job_dir = resolve_output_dir(spark, output_dir)
    encoder = inputs.load_token_encoder(spark, data_dir)
    model = ProductSearch.build(
        inputs.documents(spark, data_dir), encoder, f"{job_dir}/model"
    )
    return replay_rows(
        SearchRequestJob(spark, job_dir, model),
        load_table(spark, data_dir, "search_requests"),
    )


def stream_index_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the catalogue, upsert a stream of out-of-order listing updates, and return the indexed documents."""
    job_dir = resolve_output_dir(spark, output_dir)
    encoder = inputs.load_token_encoder(spark, data_dir)
    index = VectorIndex(spark, f"{job_dir}/index")
    append_documents(index, inputs.documents(spark, data_dir), encoder)
    indexed = replay_rows(
        IndexUpsertJob(job_dir, index, encoder),
        load_table(spark, data_dir, "product_updates"),
    )
    return indexed.selectExpr(*DOCUMENT_COLUMNS, "update_id")


def stream_label_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest label files as they arrive and return the mean relevance score per query and product."""
    lines = load_table(spark, data_dir, "feed_lines").where(
        f"file_name = '{LABELS.file_name}'"
    )
    return replay_files(
        LabelIngestJob(spark, resolve_output_dir(spark, output_dir)), lines
    )


def stream_judgment_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Update the quality metrics per query class as judgments arrive and return the final values."""
    queries = load_table(spark, data_dir, "search_queries")
    vectors = inputs.load_vector_tables(spark, data_dir)
    job = JudgmentMetricsJob(
        resolve_output_dir(spark, output_dir), queries, *vectors, width
    )
    return replay_rows(job, load_table(spark, data_dir, "judgments"))


def stream_search_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly counts of out-of-vocabulary tokens and of requests with no in-vocabulary token."""
    job = SearchHealthJob(
        spark,
        resolve_output_dir(spark, output_dir),
        load_table(spark, data_dir, "token_vectors"),
    )
    return replay_rows(job, load_table(spark, data_dir, "search_requests"))
