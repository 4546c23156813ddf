"""Build and maintain the persisted vector index."""

from __future__ import annotations

import logging
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.model import ProductSearch
from shelfscout.operators import catalog
from shelfscout.operators.indexing import (
    BatchedBuild,
    append_documents,
    compact_index,
    create_index,
    merge_updates,
    store_changes,
    vector_statuses,
)
from shelfscout.operators.neighbours import TOP_K
from shelfscout.operators.skew import fetch_details
from shelfscout.plans import inputs
from shelfscout.sources.index import BASE, EmptyBuildError, VectorIndex
from shelfscout.sources.tables import (
    SOURCE_EMBEDDING_DIM,
    load_table,
    load_tables,
    publish_table,
)
from shelfscout.workspace import materialize, resolve_output_dir

logger = logging.getLogger(__name__)

DOCUMENT_COLUMNS = [
    "product_id",
    "product_name",
    "product_text",
    "CAST(embedding AS array<float>) AS embedding",
]


def index_create(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variant: str = BASE,
) -> DataFrame:
    """Encode the full catalog into one index variant and return it as read back from storage."""
    path = _index_path(spark, output_dir)
    products = load_table(spark, data_dir, "products")
    catalog.log_dropped_rows(products)
    create_index(
        VectorIndex(spark, path, variant),
        catalog.documents(products),
        inputs.load_token_encoder(spark, data_dir),
    )
    return (
        VectorIndex(spark, path, variant)
        .read()
        .selectExpr("variant", *DOCUMENT_COLUMNS)
    )


def index_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the catalog, then append new products from the updates.

    The updates are appended twice to simulate a retry. Appending is idempotent, so the retry adds no rows.
    """
    path = _index_path(spark, output_dir)
    encoder = inputs.load_token_encoder(spark, data_dir)
    new_listings = catalog.get_first_listings(
        load_table(spark, data_dir, "product_updates")
    )
    for documents in (inputs.documents(spark, data_dir), new_listings, new_listings):
        logger.info(
            "Appended %d documents",
            append_documents(VectorIndex(spark, path), documents, encoder),
        )
    return VectorIndex(spark, path).read().selectExpr(*DOCUMENT_COLUMNS, "update_id")


def index_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the catalog, then apply each product's latest update as an upsert or, if withdrawn, a delete."""
    path = _index_path(spark, output_dir)
    encoder = inputs.load_token_encoder(spark, data_dir)
    append_documents(
        VectorIndex(spark, path), inputs.documents(spark, data_dir), encoder
    )
    merge_updates(
        VectorIndex(spark, path),
        load_table(spark, data_dir, "product_updates"),
        encoder,
    )
    return VectorIndex(spark, path).read().selectExpr(*DOCUMENT_COLUMNS, "update_id")


def index_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Merge updates daily and compact weekly, showing that the final compaction leaves search results unchanged.

    Each hit includes the document count and the number of vectors in active files, including stale vectors.
    """
    documents = inputs.documents(spark, data_dir)
    queries = inputs.query_texts(spark, data_dir)
    model = ProductSearch.build(
        documents,
        inputs.load_token_encoder(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )
    updates = load_table(spark, data_dir, "product_updates").withColumn(
        "day", F.to_date("received_at")
    )
    updates = publish_table(
        updates.hint("rebalance", "day"),
        resolve_output_dir(spark, None),
        "updates",
        ["day"],
    )

    def search_with_index_stats(phase: str) -> DataFrame:
        snapshot, (document_count, vector_count) = (
            model.index.read(),
            model.index.sizes(),
        )
        hits = fetch_details(
            model.search(queries, k),
            snapshot.select("product_id", "update_id"),
            "product_id",
        )
        count_exprs = (
            f"{document_count}L AS documents",
            f"{vector_count}L AS stored_vectors",
        )
        return hits.selectExpr(
            f"'{phase}' phase",
            *queries.columns,
            "rank",
            "product_id",
            "score",
            "update_id",
            *count_exprs,
        )

    days = sorted(row.day for row in updates.select("day").distinct().collect())
    for _, days_in_week in groupby(days, lambda day: day.isocalendar()[:2]):
        compact_index(model.index)
        for day in days_in_week:
            store_changes(
                model.index, updates.where(F.col("day") == day), model.encoder
            )
    hits_before = search_with_index_stats("before")
    compact_index(model.index)
    return hits_before.union(search_with_index_stats("after"))


def index_build_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    stop_in_batch: int = 1,
) -> DataFrame:
    """Simulate failure recovery by interrupting a batched build mid-batch and resuming it in a second run.

    Each document in the final index includes its batch number and the run that completed the batch.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    encoder = inputs.load_token_encoder(spark, data_dir)
    documents = inputs.documents(spark, data_dir)

    def open_build() -> BatchedBuild:
        return BatchedBuild(
            spark, f"{base_dir}/build", VectorIndex(spark, f"{base_dir}/index"), encoder
        )

    open_build().run(
        documents, batches, should_stop=lambda batch_no: batch_no == stop_in_batch
    )
    resumed_build = open_build()
    resumed_build.run(documents, batches)
    indexed = (
        VectorIndex(spark, f"{base_dir}/index")
        .read()
        .join(resumed_build.finished_batches(), "segment")
    )
    return indexed.selectExpr(*DOCUMENT_COLUMNS, "batch_no", "run_no")


def vector_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Validate source vectors against the catalog, index the valid ones and quarantine the rest with their status."""
    base_dir = resolve_output_dir(spark, output_dir)
    encoder_metadata = {"kind": "delivered", "width": width}
    statuses = materialize(
        vector_statuses(
            *load_tables(spark, data_dir, "products", "product_vectors"), width
        )
    )
    publish_table(
        statuses.where("status NOT IN ('ok', 'missing')"),
        base_dir,
        "quarantined_vectors",
    )
    try:
        VectorIndex(spark, f"{base_dir}/index", "delivered").create(
            statuses.where("status = 'ok'"), encoder_metadata
        )
    except EmptyBuildError:
        logger.warning("No delivered vector can be indexed; the index stays as it was")
    return statuses.drop("embedding")


def _index_path(spark: SparkSession, output_dir: str | None) -> str:
    return f"{resolve_output_dir(spark, output_dir)}/index"
