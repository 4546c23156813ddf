"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscout.workspace import session_settings

# Keep state on executor disks instead of the JVM heap, and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in ``folder`` and resumes on restart."""

    def __init__(self, folder: str):
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the job on ``stream_df``. Keyword arguments, such as ``availableNow=True``, configure the trigger."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.process)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with session_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONFIG):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, such as stateful operators, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and commit its output. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last committed batch."""


def deduplicate_requests(requests_df: DataFrame, dedup_window: str | None) -> DataFrame:
    """Deduplicate a request stream by request_id.

    By default every ID stays in state, so duplicates are dropped however late they arrive. With a
    ``dedup_window`` such as '7 days', IDs expire that long after they were read, which bounds the state.
    The watermark uses processing time, so a request is never dropped for arriving late.
    """
    if dedup_window is None:
        return requests_df.dropDuplicates(["request_id"])
    watermarked_df = requests_df.withColumn(
        "read_at", F.current_timestamp()
    ).withWatermark("read_at", dedup_window)
    return watermarked_df.dropDuplicatesWithinWatermark(["request_id"]).drop("read_at")
