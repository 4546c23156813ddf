"""Streaming jobs that process search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.model import ProductSearch
from shelfscout.operators.neighbours import TOP_K
from shelfscout.operators.vocabulary import vocabulary_coverage
from shelfscout.streaming.base import StreamJob, deduplicate_requests
from shelfscout.streaming.tables import StreamTable
from shelfscout.workspace import materialize

_HOUR_COLUMNS = ["request_day", "request_hour"]
_COUNT_COLUMNS = ["requests", "blind_requests", "tokens", "unknown_tokens"]


class SearchRequestJob(StreamJob):
    """Runs a search for each deduplicated request and appends the hits to a results table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: ProductSearch,
        k: int = TOP_K,
        dedup_window: str | None = None,
    ):
        super().__init__(folder)
        self._model = model
        self._k = k
        self._copies_within = dedup_window
        schema = "request_id bigint, rank int, product_id bigint, score double"
        self._hits = StreamTable(spark, f"{folder}/hits", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_requests(
            stream_df.select("request_id", "query").where("query IS NOT NULL"),
            self._copies_within,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hits.add(
            self._model.predict(batch_df, self._k, with_texts=False), batch_id
        )

    def result(self) -> DataFrame:
        return self._hits.read()


class SearchHealthJob(StreamJob):
    """Tracks hourly out-of-vocabulary counts for search queries.

    Hourly windows never close: a late request is counted in its event-time hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vocabulary_df: DataFrame,
        dedup_window: str | None = None,
    ):
        super().__init__(folder)
        self._vocabulary = vocabulary_df
        self._copies_within = dedup_window
        schema = "request_day date, request_hour int, " + ", ".join(
            f"{name} bigint" for name in _COUNT_COLUMNS
        )
        self._counts = StreamTable(spark, f"{folder}/counts", schema, _sum_by_hour)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_time = F.coalesce("requested_at", "received_at")
        hour_columns = F.to_date(event_time).alias("request_day"), F.hour(
            event_time
        ).alias("request_hour")
        return deduplicate_requests(
            stream_df.select("request_id", "query", *hour_columns), self._copies_within
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: the deduplication state must advance even if this batch is already committed.
        self._counts.add(
            vocabulary_coverage(materialize(batch_df), self._vocabulary, _HOUR_COLUMNS),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._counts.read()


def _sum_by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_HOUR_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
