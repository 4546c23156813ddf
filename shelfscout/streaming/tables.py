"""Streaming sink tables that commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfscout.sources.ledger import CommitLog
from shelfscout.sources.segments import Segment, SegmentFolder

SEGMENTS_PER_MERGE = 8


class StreamTable:
    """A sink table that appends one segment per micro-batch. It is tied to a single stream's checkpoint.

    Each commit records its batch ID, so a batch replayed after a failure is detected and skipped.
    With ``combine_fn``, batches append partial aggregates that are merged on read, so the cost of
    a write scales with the batch size rather than the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine_fn: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._segments = SegmentFolder(spark, f"{path}/data", schema)
        self._batches = CommitLog(spark, f"{path}/batches")
        self._combine = combine_fn or (lambda df: df)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._read(self._state()[1]["segments"])

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch, unless it has already been committed."""
        commit_number, state = self._state()
        if batch_id > state["batch_id"]:
            segments = self._merge_newest(
                [*state["segments"], self._segments.write(batch_df)], commit_number + 1
            )
            self._batches.append(
                {"batch_id": batch_id, "segments": segments}, after=commit_number
            )

    def _merge_newest(self, segments: list[Segment], num_batches: int) -> list[Segment]:
        """Apply tiered compaction so that the segment count grows logarithmically with the number of batches."""
        while num_batches % SEGMENTS_PER_MERGE == 0:
            older = segments[:-SEGMENTS_PER_MERGE]
            latest = segments[-SEGMENTS_PER_MERGE:]
            segments = [*older, self._segments.write(self._read(latest))]
            num_batches = num_batches // SEGMENTS_PER_MERGE
        return segments

    def _read(self, segments: list[Segment]) -> DataFrame:
        return self._combine(self._segments.read(segments).drop("segment"))

    def _state(self) -> tuple[int, dict]:
        commit_number = self._batches.last_number()
        return commit_number, (
            self._batches.read(commit_number)
            if commit_number
            else {"batch_id": -1, "segments": []}
        )
