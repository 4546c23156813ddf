"""Build a persisted index and update it incrementally. Only rows that are actually written are encoded."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.bounded import create_local_dataframe
from shelfscout.encoders import Encoder
from shelfscout.functions.vectors import is_finite, is_nonzero
from shelfscout.operators.catalog import get_latest_updates
from shelfscout.sources.index import EncoderMismatchError, VectorIndex
from shelfscout.sources.ledger import CommitLog
from shelfscout.sources.segments import total_rows
from shelfscout.workspace import generate_unique_id

logger = logging.getLogger(__name__)

# Compact the index once the ratio of change rows to document rows exceeds this threshold.
COMPACTION_RATIO = 0.5
MAX_CHANGE_SEGMENTS = 16


def create_index(index: VectorIndex, documents: DataFrame, encoder: Encoder) -> int:
    """Overwrite the index variant with ``documents`` and return the row count. Empty input is rejected."""
    return total_rows(
        index.create(
            encoder.encode(documents, "product_text"), encoder.identity
        ).documents
    )


def append_documents(index: VectorIndex, documents: DataFrame, encoder: Encoder) -> int:
    """Insert documents that are not yet indexed and return their count. Creates the index if it is empty.

    Existing products are left unchanged, and a deleted product can only be restored by ``merge_updates``.
    """
    if not index.is_populated():
        return 0 if documents.isEmpty() else create_index(index, documents, encoder)
    new_documents = documents.join(
        index.known_versions().select("product_id"), "product_id", "left_anti"
    )
    return index.add_documents(
        encoder.encode(new_documents, "product_text"), encoder.identity
    )


def store_changes(index: VectorIndex, updates: DataFrame, encoder: Encoder) -> int:
    """Write upserts and deletes as one change segment and return the number of products changed.

    An update is applied only if it is newer than the indexed version, so late, duplicate and out-of-order
    updates are safe. The write is incremental: existing rows are never rewritten.
    """
    stored_versions = (
        index.known_versions()
        .where("update_id IS NOT NULL")
        .toDF("stored_id", "stored_at", "stored_update")
    )
    is_stale = F.expr(
        "product_id = stored_id AND (changed_at, update_id) <= (stored_at, stored_update)"
    )
    newer_updates = get_latest_updates(updates).join(
        stored_versions, is_stale, "left_anti"
    )
    return index.add_changes(
        encoder.encode(newer_updates, "product_text"), encoder.identity
    )


def merge_updates(index: VectorIndex, updates: DataFrame, encoder: Encoder) -> int:
    """Run ``store_changes``, then compact if enough changes have accumulated."""
    num_changed = store_changes(index, updates, encoder)
    snapshot = index.snapshot()
    if total_rows(snapshot.changes) > COMPACTION_RATIO * total_rows(snapshot.documents):
        compact_index(index)
    elif len(snapshot.changes) > MAX_CHANGE_SEGMENTS:
        index.compact_changes()
    return num_changed


def compact_index(index: VectorIndex) -> tuple[int, int]:
    """Merge all changes into the documents, then log and return the active file counts before and after."""
    files_before = len(index.stored_rows().inputFiles())
    index.compact()
    files_after = len(index.stored_rows().inputFiles())
    logger.info(
        "Variant '%s' of %s used %d files, and now uses %d",
        index.variant,
        index.path,
        files_before,
        files_after,
    )
    return files_before, files_after


def vector_statuses(products: DataFrame, vectors: DataFrame, width: int) -> DataFrame:
    """Return the validation ``status``, vector ``width`` and ``embedding`` of each product in either table."""
    catalog_ids = (
        products.select("product_id")
        .dropna()
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    status = (
        F.when(F.isnull("delivered"), "missing")
        .when(F.isnull("listed"), "stale")
        .when(F.isnull("embedding"), "null")
        .when(F.array_size("embedding") != width, "wrong_width")
        .when(~is_finite("embedding"), "not_finite")
        .when(~is_nonzero("embedding"), "zero")
        .otherwise("ok")
    )
    joined = catalog_ids.join(
        vectors.withColumn("delivered", F.lit(True)), "product_id", "full"
    )
    return joined.select(
        "product_id",
        status.alias("status"),
        F.array_size("embedding").alias("width"),
        "embedding",
    )


class BatchedBuild:
    """A batched index build that can be interrupted at any point and resumed.

    ``folder`` holds the documents staged at the start of the build and a checkpoint for each completed
    batch. The new index becomes visible to readers only after all batches complete.
    """

    def __init__(
        self, spark: SparkSession, folder: str, index: VectorIndex, encoder: Encoder
    ):
        self._spark = spark
        self._folder = folder
        self._index = index
        self._encoder = encoder
        self._runs = CommitLog(spark, f"{folder}/runs")
        self._finished = CommitLog(spark, f"{folder}/finished")
        self._published = CommitLog(spark, f"{folder}/published")

    def run(
        self,
        documents: DataFrame,
        num_batches: int,
        should_stop: Callable[[int], bool] | None = None,
    ) -> bool:
        """Process the pending batches and return whether the build is complete.

        ``documents`` and ``num_batches`` are only used on the first run. ``should_stop`` is called after each
        batch is written; if it returns True, the run stops without committing that batch.
        """
        if self._published.last_number():
            return True
        plan = (
            self._runs.read(1)
            if self._runs.last_number()
            else self._stage(documents, num_batches)
        )
        if plan["encoder"] != self._encoder.identity:
            raise EncoderMismatchError(
                f"The build in {self._folder} was begun by {plan['encoder']}."
            )
        run_no = self._runs.append(plan)
        staged = self._spark.read.schema(plan["schema"]).parquet(plan["documents"])
        for batch_no in range(self._finished.last_number(), plan["batches"]):
            batch = self._encoder.encode(
                staged.where(f"batch_no = {batch_no}"), "product_text"
            )
            segment = self._index.segments.write(batch)
            if should_stop and should_stop(batch_no):
                logger.info(
                    "Run %d stopped before finishing batch %d", run_no, batch_no
                )
                return False
            self._finished.append(
                {"batch_no": batch_no, "run_no": run_no, "segment": segment},
                after=batch_no,
            )
        snapshot = self._index.create_from(
            [record["segment"] for record in self._finished.read_all()], plan["encoder"]
        )
        self._published.append({"snapshot": snapshot.number})
        return True

    def finished_batches(self) -> DataFrame:
        """Return (segment, batch_no, run_no) for each completed batch."""
        records = self._finished.read_all()
        columns = {
            name: [record[name] for record in records]
            for name in ("batch_no", "run_no")
        }
        columns["segment"] = [record["segment"]["name"] for record in records]
        return create_local_dataframe(
            self._spark, "segment string, batch_no bigint, run_no int", columns
        )

    def _stage(self, documents: DataFrame, num_batches: int) -> dict:
        """Write the documents partitioned by batch, so each batch scans one partition, and return the build plan."""
        if num_batches < 1:
            raise ValueError(f"A build has at least one batch, not {num_batches}.")
        path = f"{self._folder}/documents-{generate_unique_id()}"
        encoder = self._encoder.identity
        batched = documents.selectExpr(
            "*", f"pmod(xxhash64(product_id), {num_batches}) AS batch_no"
        )
        batched.write.partitionBy("batch_no").parquet(path)
        return {
            "documents": path,
            "schema": batched.schema.toDDL(),
            "batches": num_batches,
            "encoder": encoder,
        }
