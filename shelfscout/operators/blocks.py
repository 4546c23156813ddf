"""Rows packed into NumPy blocks, and the distributed array sum that all model fitting builds on."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.bounded import get_task_bytes
from shelfscout.workspace import materialize_with_total, session_settings

Block = dict[str, np.ndarray]

# Each stored block is one large row, so an Arrow batch with the default row count would hold a task's entire input.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}

_ENTRY_BYTES = 12


@dataclass(frozen=True)
class Blocks:
    """A DataFrame paired with a function that converts each of its Arrow batches to blocks."""

    frame: DataFrame
    read: Callable[[pa.RecordBatch], Iterable[Block]]

    def where(self, keeps: Callable[[Block], bool]) -> Blocks:
        """Filter the blocks with the predicate ``keeps``."""
        read = self.read
        return replace(self, read=lambda batch: filter(keeps, read(batch)))

    def map(self, func: Callable[[Block], pa.RecordBatch], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the results as a DataFrame."""
        return self.map_tasks(partial(map, func), schema)

    def map_tasks(
        self, func: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's blocks and return the results as a DataFrame."""
        read = self.read

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return func(_iter_blocks(batches, read))

        return self.frame.mapInArrow(map_blocks, schema)

    def sum(
        self, statistic: Callable[[Block], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum a model-sized ``statistic`` over all blocks, returning zeros if there are none.

        Unless the partial sums are known to be small enough to collect, they are aggregated by position in a
        shuffle, so the driver receives one array regardless of the number of tasks.
        """
        size = math.prod(shape)

        def sum_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            total = sum(map(statistic, blocks), np.zeros(shape)).ravel()
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                {"position": nonzero.astype(np.int32), "value": total[nonzero]}
            )

        entries = self.map_tasks(sum_partition, "position int, value double")
        if not self._tasks_fit_one_fetch(size):
            entries = entries.groupBy("position").agg(F.sum("value").alias("value"))
        with session_settings(self.frame.sparkSession, SMALL_BATCH_CONF):
            table = entries.toArrow()
        sums = np.bincount(
            np.asarray(table["position"]), np.asarray(table["value"]), size
        )
        return sums.astype(np.float64).reshape(shape)

    def stored(self, row_count_key: str, rebalance: bool = False) -> StoredBlocks:
        """Materialize the blocks to shared storage for reuse. ``row_count_key`` names an array with one item per row.

        ``rebalance`` evens out partition sizes, which helps when the DataFrame is read directly from files.
        """

        def serialize_block(block: Block) -> pa.RecordBatch:
            buffer = io.BytesIO()
            np.savez(buffer, **block)
            return pa.record_batch(
                {"rows": [len(block[row_count_key])], "block": [buffer.getvalue()]}
            )

        packed = self.map(serialize_block, "rows bigint, block binary")
        with session_settings(self.frame.sparkSession, SMALL_BATCH_CONF):
            packed, num_rows = materialize_with_total(
                packed.hint("rebalance") if rebalance else packed, F.col("rows")
            )
        return StoredBlocks(
            packed, _deserialize_blocks, num_rows, packed.rdd.getNumPartitions()
        )

    def _tasks_fit_one_fetch(self, size: int) -> bool:
        return False


@dataclass(frozen=True)
class StoredBlocks(Blocks):
    """Materialized blocks that survive executor loss. Scanning them does not recompute joins or row conversions."""

    rows: int
    partitions: int

    def _tasks_fit_one_fetch(self, size: int) -> bool:
        return self.partitions * size * _ENTRY_BYTES <= get_task_bytes(
            self.frame.sparkSession
        )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], read: Callable[[pa.RecordBatch], Iterable[Block]]
) -> Iterator[Block]:
    return (block for batch in batches if len(batch) for block in read(batch))


def _deserialize_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    return (
        dict(np.load(io.BytesIO(payload.as_buffer()))) for payload in batch["block"]
    )
