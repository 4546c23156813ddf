"""Apply a stream of product listing updates to the vector index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfscout.encoders import Encoder
from shelfscout.operators.indexing import merge_updates
from shelfscout.sources.index import VectorIndex
from shelfscout.streaming.base import StreamJob


class IndexUpsertJob(StreamJob):
    """Upserts each micro-batch into the index.

    The index tracks the latest update for every product, including withdrawn ones. The stream is
    therefore stateless, and stale, duplicate or replayed updates are no-ops.
    """

    def __init__(self, folder: str, index: VectorIndex, encoder: Encoder):
        super().__init__(folder)
        self._index = index
        self._encoder = encoder

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_updates(self._index, batch_df, self._encoder)

    def result(self) -> DataFrame:
        return self._index.read()
