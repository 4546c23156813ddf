"""Persistent vector index, stored as Parquet with one row per product and variant.

    <path>/<variant>/data/segment=<name>/   immutable data files
    <path>/<variant>/snapshots/<n>.json     snapshot metadata: the index's segments and their encoder

Every update writes new segments first and commits a snapshot last. A failed update leaves the index
unchanged, and earlier snapshots remain readable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.bounded import broadcast_if_few_rows
from shelfscout.sources.ledger import CommitLog
from shelfscout.sources.segments import (
    ROWS_PER_FILE,
    Segment,
    SegmentFolder,
    total_rows,
)

BASE, TUNED = "base", "tuned"

# Embeddings are stored as doubles so that distances lose no precision. A withdrawn product keeps a
# tombstone row so that an older, late-arriving update cannot restore it.
SCHEMA = (
    "product_id bigint, product_name string, product_text string, embedding array<double>, "
    "update_id bigint, changed_at timestamp_ntz, withdrawn boolean"
)


class EmptyBuildError(ValueError):
    """Raised when a build has no documents. The index is left unchanged."""


class EncoderMismatchError(ValueError):
    """Raised when an encoder differs from the index's, since their vectors are not comparable."""


@dataclass(frozen=True)
class Snapshot:
    """A version of the index. ``documents`` have one row per product; rows in ``changes`` supersede them.

    ``encoder`` identifies the encoder and the embedding dimension. ``content`` is the number of the last snapshot that
    modified any product, so compaction does not advance it.
    """

    number: int = 0
    documents: Sequence[Segment] = ()
    changes: Sequence[Segment] = ()
    encoder: dict | None = None
    content: int = 0


class VectorIndex:
    """One variant of an index. A missing or empty directory is treated as an empty index."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        variant: str = BASE,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.path = path
        self.variant = variant
        self.segments = SegmentFolder(
            spark, f"{path}/{variant}/data", SCHEMA, rows_per_file
        )
        self._snapshots = CommitLog(spark, f"{path}/{variant}/snapshots")

    def snapshot(self, snapshot_number: int | None = None) -> Snapshot:
        """Return the given snapshot, or the latest by default."""
        snapshot_number = (
            self._snapshots.last_number()
            if snapshot_number is None
            else snapshot_number
        )
        return (
            Snapshot(snapshot_number, **self._snapshots.read(snapshot_number))
            if snapshot_number
            else Snapshot()
        )

    def read(self, snapshot_number: int | None = None) -> DataFrame:
        """Return one row per active (not withdrawn) product."""
        active_df = self._current_rows(self.snapshot(snapshot_number)).where(
            "withdrawn IS NOT TRUE"
        )
        return active_df.drop("withdrawn").select(
            F.lit(self.variant).alias("variant"), "*"
        )

    def is_populated(self) -> bool:
        """Return whether the index contains any active document."""
        snapshot = self.snapshot()
        return (
            bool(snapshot.documents or snapshot.changes)
            and not self.read(snapshot.number).isEmpty()
        )

    def stored_rows(self) -> DataFrame:
        """Return all rows in the latest snapshot, including superseded rows and tombstones."""
        snapshot = self.snapshot()
        return self.segments.read([*snapshot.documents, *snapshot.changes])

    def sizes(self) -> tuple[int, int]:
        """Return the latest snapshot's active product count and its vector count, including superseded vectors."""
        snapshot = self.snapshot()
        tombstone_count = self.stored_rows().where("withdrawn").count()
        vector_count = (
            total_rows([*snapshot.documents, *snapshot.changes]) - tombstone_count
        )
        active_count = (
            self.read(snapshot.number).count() if snapshot.changes else vector_count
        )
        return active_count, vector_count

    def known_versions(self) -> DataFrame:
        """Return (product_id, changed_at, update_id) for every stored row."""
        return self.stored_rows().select("product_id", "changed_at", "update_id")

    def check_encoder(self, encoder: dict) -> None:
        """Raise EncoderMismatchError if the stored vectors were produced by a different encoder."""
        if (stored_encoder := self.snapshot().encoder) not in (None, encoder):
            raise EncoderMismatchError(
                f"Variant '{self.variant}' of {self.path} was made by {stored_encoder}, not by {encoder}."
            )

    def create(self, df: DataFrame, encoder: dict) -> Snapshot:
        """Overwrite this variant with ``df``, which must be unique on product_id."""
        return self.create_from([self.segments.write(df)], encoder)

    def create_from(
        self,
        segments: Sequence[Segment],
        encoder: dict,
        changes: Sequence[Segment] = (),
    ) -> Snapshot:
        """Overwrite this variant with existing document ``segments`` and optional ``changes``."""
        if total_rows([*segments, *changes]) == 0:
            raise EmptyBuildError(
                f"No documents to build variant '{self.variant}' of {self.path} from."
            )
        snapshot_number = self._snapshots.last_number()
        return self._publish(
            Snapshot(
                snapshot_number, segments, changes, encoder, content=snapshot_number + 1
            )
        )

    def copy_from(self, source: VectorIndex) -> Snapshot:
        """Overwrite this variant with a shallow clone of the latest snapshot of ``source``, including tombstones.

        The source files are shared and must not be deleted. They are immutable, so later changes stay isolated.
        """
        snapshot = source.snapshot()
        share = source.segments.share
        return self.create_from(
            share(snapshot.documents), snapshot.encoder, share(snapshot.changes)
        )

    def add_documents(self, df: DataFrame, encoder: dict) -> int:
        """Append products that have never been indexed and return the row count."""
        return self._add("documents", df, encoder)

    def add_changes(self, df: DataFrame, encoder: dict) -> int:
        """Append changes and return the row count. Each must be newer than any stored row for its product."""
        return self._add(
            "changes",
            df.withColumn("embedding", F.expr("if(withdrawn, NULL, embedding)")),
            encoder,
        )

    def compact(self) -> Snapshot:
        """Compact all segments into one so that reads are a plain scan. Nothing is re-encoded.

        Updated rows are written to separate files. A merge reads only those rows, so it can use Parquet statistics
        to skip all other files. The remaining rows are shuffled only if they span multiple segments.
        """
        snapshot = self.snapshot()
        if len(snapshot.documents) <= 1 and not snapshot.changes:
            return snapshot
        unchanged_df = self._unchanged_documents(snapshot)
        updated_df = unchanged_df.where("update_id IS NOT NULL").unionByName(
            self._newest_changes(snapshot)
        )
        original_df = unchanged_df.where("update_id IS NULL")
        if len(snapshot.documents) > 1:
            original_df = original_df.hint("rebalance")
        compacted_segment = self.segments.write(
            original_df.unionByName(updated_df.hint("rebalance"))
        )
        return self._publish(
            replace(snapshot, documents=[compacted_segment], changes=[])
        )

    def compact_changes(self) -> Snapshot:
        """Compact only the change segments into one. The cost is independent of the catalogue size."""
        snapshot = self.snapshot()
        return self._publish(
            replace(
                snapshot, changes=[self.segments.write(self._newest_changes(snapshot))]
            )
        )

    def _add(self, field_name: str, df: DataFrame, encoder: dict) -> int:
        self.check_encoder(encoder)
        snapshot = self.snapshot()
        segment = self.segments.write(df)
        if segment["rows"]:
            updated_fields = {field_name: [*getattr(snapshot, field_name), segment]}
            self._publish(
                replace(
                    snapshot,
                    **updated_fields,
                    encoder=encoder,
                    content=snapshot.number + 1,
                )
            )
        return segment["rows"]

    def _current_rows(self, snapshot: Snapshot) -> DataFrame:
        unchanged_df = self._unchanged_documents(snapshot)
        return (
            unchanged_df.unionByName(self._newest_changes(snapshot))
            if snapshot.changes
            else unchanged_df
        )

    def _unchanged_documents(self, snapshot: Snapshot) -> DataFrame:
        documents_df = self.segments.read(snapshot.documents)
        if not snapshot.changes:
            return documents_df
        changed_ids_df = self.segments.read(snapshot.changes).select("product_id")
        changed_ids_df = broadcast_if_few_rows(
            changed_ids_df, total_rows(snapshot.changes)
        )
        return documents_df.join(changed_ids_df, "product_id", "left_anti")

    def _newest_changes(self, snapshot: Snapshot) -> DataFrame:
        changes_df = self.segments.read(snapshot.changes)
        if len(snapshot.changes) == 1:
            return changes_df
        # A product has at most one row per segment, so the window partitions are small.
        recency_rank = F.expr(
            "row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC)"
        )
        return changes_df.withColumn("age", recency_rank).where("age = 1").drop("age")

    def _publish(self, snapshot: Snapshot) -> Snapshot:
        record = {
            name: value for name, value in vars(snapshot).items() if name != "number"
        }
        return replace(
            snapshot, number=self._snapshots.append(record, after=snapshot.number)
        )
