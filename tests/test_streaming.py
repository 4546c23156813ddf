"""Test exactly-once stream processing across restarts, replays, duplicates and late data."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfscout.encoders import HashingEncoder
from shelfscout.model import ProductSearch
from shelfscout.sources.delimited import LABELS
from shelfscout.sources.tables import SCHEMAS
from shelfscout.streaming.labels import LabelIngestJob
from shelfscout.streaming.requests import SearchRequestJob, SearchHealthJob
from shelfscout.streaming.tables import SEGMENTS_PER_MERGE, StreamTable
from tests.helpers import frame, collect_sorted_rows

NOON = datetime(2024, 3, 4, 12)
LAST_YEAR = datetime(2023, 3, 4, 23, 59)


def write_requests_and_run(spark, job, requests: list[tuple]) -> None:
    """Append a file of (request_id, requested_at, query) rows and run the job on all available input."""
    rows = [
        (request_id, requested_at, NOON, query)
        for request_id, requested_at, query in requests
    ]
    frame(spark, "search_requests", rows).coalesce(1).write.mode("append").parquet(
        f"{job.folder}/inbox"
    )
    stream = spark.readStream.schema(SCHEMAS["search_requests"]).parquet(
        f"{job.folder}/inbox"
    )
    job.start(stream, availableNow=True).awaitTermination()


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 2})


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_restart_after_crash_does_not_lose_or_duplicate_hits(
    spark, tmp_path, published
):
    class CrashingJob(SearchRequestJob):
        def process(self, batch, batch_id):
            if published:
                super().process(batch, batch_id)
            raise RuntimeError("power cut")

    documents = frame(
        spark,
        "product_id bigint, product_text string",
        [(7, "oak table"), (8, "red lamp")],
    )
    model = ProductSearch.build(documents, HashingEncoder(64), f"{tmp_path}/model")
    job_dir = f"{tmp_path}/job"
    with pytest.raises(StreamingQueryException, match="power cut"):
        write_requests_and_run(
            spark,
            CrashingJob(spark, job_dir, model, k=1),
            [(1, NOON, "oak"), (1, NOON, "oak"), (2, NOON, None)],
        )
    job = SearchRequestJob(spark, job_dir, model, k=1)
    write_requests_and_run(spark, job, [(1, NOON, "oak"), (3, LAST_YEAR, "LAMP")])
    assert collect_sorted_rows(job.result().select("request_id", "product_id")) == [
        (1, 7),
        (3, 8),
    ]


@pytest.mark.parametrize("copies_within", [None, "7 days"])
def test_counts_late_requests_by_event_hour_and_drops_duplicates(
    spark, configure, tmp_path, copies_within
):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    job = SearchHealthJob(
        spark, str(tmp_path), frame(spark, "token string", [("oak",)]), copies_within
    )
    write_requests_and_run(spark, job, [(1, NOON, "oak oak tabel"), (2, None, None)])
    assert collect_sorted_rows(job.result()) == [(date(2024, 3, 4), 12, 2, 1, 3, 1)]
    write_requests_and_run(
        spark,
        job,
        [(1, NOON, "oak oak tabel"), (3, LAST_YEAR, "zzz"), (4, NOON, "OAK")],
    )
    assert collect_sorted_rows(job.result()) == [
        (date(2023, 3, 4), 23, 1, 1, 1, 1),
        (date(2024, 3, 4), 12, 3, 1, 4, 1),
    ]


def test_each_label_file_is_ingested_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_file(filename: str, *lines: str) -> list[tuple]:
        (input_dir / filename).write_text("\n".join(lines))
        job = LabelIngestJob(spark, f"{tmp_path}/job")
        job.start(
            spark.readStream.text(str(input_dir)), availableNow=True
        ).awaitTermination()
        return collect_sorted_rows(job.result())

    assert ingest_file(
        "monday.tsv", LABELS.header, "1\t5\t6\tExact", "2\tx\t6\tExact"
    ) == [(5, 6, 1, 1.0)]
    assert ingest_file("no-header.tsv", "3\t5\t6\tExact", "4\t5\t6\tExact") == [
        (5, 6, 1, 1.0)
    ]
    assert ingest_file("tuesday.tsv", LABELS.header, "1\t5\t6") == [(5, 6, 2, 0.5)]


def test_stream_table_skips_replayed_batches_and_compacts_segments(spark, tmp_path):
    table = StreamTable(
        spark,
        str(tmp_path),
        "key int, n bigint",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )
    for batch_id in [0, 0, *range(1, SEGMENTS_PER_MERGE + 2), 3]:
        table.add(frame(spark, "key int, n bigint", [(batch_id % 2, 1)]), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 5), (1, 5)]
    assert len(table.read().inputFiles()) == 3
