"""Tests for the vector index lifecycle: create, append, merge, compact and resume."""

from __future__ import annotations

import itertools
import logging
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfscout.bounded import BROADCAST_BYTES_SETTING
from shelfscout.encoders import HashingEncoder, TokenVectorEncoder
from shelfscout.operators.indexing import (
    BatchedBuild,
    append_documents,
    create_index,
    merge_updates,
    store_changes,
)
from shelfscout.plans import indexing
from shelfscout.plans.indexing_sql import INDEX_CREATE
from shelfscout.sources.index import EmptyBuildError, EncoderMismatchError, VectorIndex
from shelfscout.sources.ledger import CommitLog
from shelfscout.sources.tables import load_published_table
from tests.helpers import (
    assert_same_result,
    frame,
    collect_sorted_rows,
    run_sql,
    parametrize_datasets,
    get_shuffle_write_bytes,
)


class LengthEncoder(HashingEncoder):
    """Test encoder that embeds a text as its length, fails on the text 'poison', and records its inputs."""

    def __init__(self):
        super().__init__(1)
        self.given = []

    def encode(self, df, text, output="embedding"):
        self.given.append(df)
        return df.withColumn(
            output,
            F.expr(
                f"array(double(if({text} = 'poison', raise_error('poison'), length({text}))))"
            ),
        )


@pytest.fixture
def index(spark, tmp_path) -> VectorIndex:
    return VectorIndex(spark, str(tmp_path / "index"))


def documents(spark, texts: dict[int, str]):
    return frame(
        spark, "product_id bigint, product_text string", list(texts.items())
    ).coalesce(1)


def updates(spark, *changes: tuple[int, int, int, str | None]):
    """Build an updates DataFrame from (update_id, product_id, change day, text); a None text withdraws the product."""
    rows = [
        (
            update_id,
            product_id,
            datetime(2024, 3, day),
            datetime(2024, 4, 1),
            text is None,
            None,
            text,
        )
        for update_id, product_id, day, text in changes
    ]
    return frame(spark, "product_updates", rows)


def read_indexed_texts(index: VectorIndex, snapshot: int | None = None) -> list[tuple]:
    return collect_sorted_rows(
        index.read(snapshot).select("product_id", "product_text")
    )


def get_data_file_mtimes(index: VectorIndex) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(index.path).rglob("*.parquet")
    }


def test_missing_or_empty_directory_has_no_documents(spark, index, tmp_path):
    assert not index.is_populated() and read_indexed_texts(index) == []
    assert not VectorIndex(spark, str(tmp_path)).is_populated()


def test_build_overwrites_only_its_own_variant(spark, index):
    tuned_index = VectorIndex(spark, index.path, "tuned")
    create_index(index, documents(spark, {1: "a", 2: "b"}), LengthEncoder())
    create_index(tuned_index, documents(spark, {1: "tuned"}), LengthEncoder())
    create_index(index, documents(spark, {3: "c"}), LengthEncoder())
    merge_updates(index, updates(spark, (1, 1, 1, None)), LengthEncoder())
    assert (read_indexed_texts(index), read_indexed_texts(tuned_index)) == (
        [(3, "c")],
        [(1, "tuned")],
    )
    assert read_indexed_texts(index, snapshot=1) == [(1, "a"), (2, "b")]


def test_empty_build_or_failed_merge_preserves_existing_index(spark, index):
    create_index(index, documents(spark, {1: "a"}), LengthEncoder())
    with pytest.raises(EmptyBuildError):
        create_index(index, documents(spark, {}), LengthEncoder())
    with pytest.raises(Exception, match="poison"):
        merge_updates(
            index,
            updates(spark, (1, 1, 1, "changed"), (2, 2, 1, "poison")),
            LengthEncoder(),
        )
    assert read_indexed_texts(index) == [(1, "a")]


def test_index_rejects_mismatched_encoder(spark, index):
    def create_encoder(*vector: float) -> TokenVectorEncoder:
        return TokenVectorEncoder.from_table(
            frame(spark, "token_vectors", [("a", list(vector), None)])
        )

    create_index(index, documents(spark, {1: "a"}), create_encoder(1, 0))
    for mismatched_encoder in (
        create_encoder(0, 1),
        create_encoder(1, 0, 0),
        HashingEncoder(2),
    ):
        with pytest.raises(EncoderMismatchError):
            append_documents(index, documents(spark, {2: "a"}), mismatched_encoder)
        with pytest.raises(EncoderMismatchError):
            merge_updates(index, updates(spark, (1, 1, 1, "b")), mismatched_encoder)
    assert (
        append_documents(index, documents(spark, {2: "a"}), create_encoder(1, 0)) == 1
    )
    assert index.snapshot().encoder["width"] == 2


def test_build_respects_rows_per_file_limit(spark, tmp_path):
    index = VectorIndex(spark, str(tmp_path), rows_per_file=4)
    create_index(
        index, documents(spark, dict.fromkeys(range(10), "a")), LengthEncoder()
    )
    assert len(get_data_file_mtimes(index)) == 3


def test_append_inserts_only_new_products_without_rewriting_files(spark, index):
    assert append_documents(index, documents(spark, {1: "a"}), LengthEncoder()) == 1
    mtimes_before = get_data_file_mtimes(index)
    encoder = LengthEncoder()
    assert [
        append_documents(index, documents(spark, {1: "changed", 2: "b"}), encoder)
        for _ in range(2)
    ] == [1, 0]
    assert read_indexed_texts(index) == [(1, "a"), (2, "b")]
    assert [collect_sorted_rows(df) for df in encoder.given] == [[(2, "b")], []]
    assert mtimes_before.items() <= get_data_file_mtimes(index).items()
    assert index.snapshot().number == 2


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
@pytest.mark.parametrize("others", [0, 50], ids=["compacting", "not compacting"])
def test_merge_keeps_latest_update_regardless_of_arrival_order(
    spark, index, order, others
):
    unchanged_texts = dict.fromkeys(range(100, 100 + others), "other")
    update_batches = [
        [(1, 1, 1, "old"), (2, 2, 1, "listed"), (3, 3, 5, "same day, earlier id")],
        [(4, 1, 2, None), (5, 2, 2, None), (6, 3, 5, "same day, later id")],
        [(7, 1, 3, "listed again"), (8, 9, 1, None), (0, 3, 4, "day before")],
    ]
    create_index(
        index, documents(spark, {1: "a", 2: "b"} | unchanged_texts), LengthEncoder()
    )
    for batch_no in order:
        merge_updates(index, updates(spark, *update_batches[batch_no]), LengthEncoder())
    assert (
        merge_updates(
            index, updates(spark, *itertools.chain(*update_batches)), LengthEncoder()
        )
        == 0
    )
    assert read_indexed_texts(index) == [
        (1, "listed again"),
        (3, "same day, later id"),
        *unchanged_texts.items(),
    ]


@pytest.mark.parametrize("compact", [VectorIndex.compact, VectorIndex.compact_changes])
def test_compaction_preserves_rows_and_tombstones(spark, index, compact):
    create_index(
        index, documents(spark, dict.fromkeys(range(10), "a")), LengthEncoder()
    )
    merge_updates(
        index, updates(spark, (1, 1, 1, "b"), (2, 2, 1, "b")), LengthEncoder()
    )
    merge_updates(index, updates(spark, (3, 1, 9, None)), LengthEncoder())
    texts_before = read_indexed_texts(index)
    snapshot = compact(index)
    merge_updates(index, updates(spark, (4, 1, 5, "too late")), LengthEncoder())
    assert len(snapshot.changes) <= 1
    assert read_indexed_texts(index) == texts_before


@pytest.mark.parametrize("budget", [1, 1 << 20], ids=["shuffled", "broadcast"])
def test_compaction_writes_updated_rows_to_separate_files(
    spark, configure, index, budget
):
    configure(
        {BROADCAST_BYTES_SETTING: budget, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    create_index(
        index, documents(spark, dict.fromkeys(range(100), "a")), LengthEncoder()
    )
    for changes in (
        [(1, 1, 1, "b"), (2, 2, 1, None)],
        [(3, 1, 2, "c"), (4, 500, 2, "new")],
    ):
        store_changes(index, updates(spark, *changes), LengthEncoder())
        index.compact()
    counts_by_file = (
        index.stored_rows()
        .groupBy(F.input_file_name())
        .agg(F.count("update_id"), F.count("*"))
    )
    assert sorted(row[1:] for row in collect_sorted_rows(counts_by_file)) == [
        (0, 98),
        (3, 3),
    ]


def test_compaction_does_not_shuffle_unchanged_products(spark, index):
    create_index(
        index,
        spark.range(5000).selectExpr("id product_id", "md5(string(id)) product_text"),
        LengthEncoder(),
    )
    store_changes(index, updates(spark, (1, 1, 1, "b")), LengthEncoder())
    bytes_before = get_shuffle_write_bytes(spark)
    index.compact()
    assert get_shuffle_write_bytes(spark) - bytes_before < 5000


def test_compaction_merges_appended_segments(spark, index):
    for product_id in range(3):
        append_documents(index, documents(spark, {product_id: "a"}), LengthEncoder())
    assert index.compact() == index.compact()
    assert len(index.stored_rows().inputFiles()) == 1 and index.sizes() == (3, 3)


def test_rows_and_sizes_before_and_after_compacting_edge_case_updates(spark, index):
    assert index.sizes() == (0, 0)
    create_index(
        index,
        documents(spark, {1: "a", 2: "a", 3: "a", 4: "a", 5: ""}),
        LengthEncoder(),
    )
    edge_case_df = updates(
        spark,
        (1, 1, 1, "b"),
        (1, 1, 1, "b"),
        (2, 2, 1, None),
        (3, None, 1, "c"),
        (None, 3, 1, "no id"),
    )
    null_flag_df = updates(spark, (4, 1, 2, ""), (5, 4, 2, None)).withColumn(
        "withdrawn", F.lit(None).cast("boolean")
    )
    assert [
        store_changes(index, df, LengthEncoder())
        for df in (edge_case_df, null_flag_df, updates(spark))
    ] == [3, 1, 0]
    expected = [(1, ""), (3, "no id"), (4, "a"), (5, "")]
    assert (read_indexed_texts(index), index.sizes()) == (expected, (4, 8))
    index.compact()
    assert (read_indexed_texts(index), index.sizes()) == (expected, (4, 4))


def test_resumed_build_encodes_only_unfinished_batches(spark, index, tmp_path):
    texts = {product_id: f"text {product_id}" for product_id in range(60)}
    build_dir = str(tmp_path / "build")
    create_index(index, documents(spark, {999: "old"}), LengthEncoder())
    assert not BatchedBuild(spark, build_dir, index, LengthEncoder()).run(
        documents(spark, texts), 4, lambda batch_no: batch_no == 2
    )
    assert read_indexed_texts(index) == [(999, "old")]

    encoder = LengthEncoder()
    resumed_build = BatchedBuild(spark, build_dir, index, encoder)
    assert resumed_build.run(
        documents(spark, {0: "changed since"}), 4
    ) and resumed_build.run(documents(spark, {}), 4)
    assert [df.first().batch_no for df in encoder.given] == [2, 3]
    assert collect_sorted_rows(resumed_build.finished_batches().drop("segment")) == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert read_indexed_texts(index) == list(texts.items())


@parametrize_datasets("small_tables", "awkward_tables")
def test_resumed_build_matches_uninterrupted_build(spark, data_dir):
    resumed_df = indexing.index_build_resume(spark, data_dir)
    assert_same_result(
        resumed_df.drop("batch_no", "run_no"),
        run_sql(data_dir, INDEX_CREATE).drop_columns("variant"),
    )
    assert collect_sorted_rows(resumed_df.select("batch_no", "run_no").distinct()) == [
        (0, 1),
        (1, 2),
        (2, 2),
    ]


def test_build_logs_skipped_row_counts(spark, awkward_tables, caplog):
    sql = """SELECT count(*) - count(product_id),
                    count(product_id) FILTER (coalesce(product_name, product_description) IS NULL) FROM products"""
    [(null_id_count, null_text_count)] = collect_sorted_rows(
        run_sql(awkward_tables, sql)
    )
    with caplog.at_level(logging.WARNING):
        indexing.index_create(spark, awkward_tables)
    assert (
        f"Left out {null_id_count} product rows without an id and {null_text_count} without a text"
        in caplog.text
    )


def test_validation_indexes_valid_vectors_and_quarantines_invalid_ones(
    spark, awkward_tables, tmp_path
):
    status_df = indexing.vector_validation(spark, awkward_tables, str(tmp_path))
    indexed_df = (
        VectorIndex(spark, f"{tmp_path}/index", "delivered")
        .read()
        .selectExpr("product_id", "'ok'")
    )
    quarantined_df = load_published_table(
        spark, str(tmp_path), "quarantined_vectors"
    ).select("product_id", "status")
    assert collect_sorted_rows(indexed_df.union(quarantined_df)) == collect_sorted_rows(
        status_df.where("status != 'missing'").drop("width")
    )


def test_commit_log_numbers_commits_and_rejects_stale_writer(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    assert [
        (commit_log.last_number(), commit_log.append({"step": step}))
        for step in range(10)
    ] == [(n, n + 1) for n in range(10)]
    with pytest.raises(FileExistsError):
        commit_log.append({"step": "stale"}, after=9)
    assert commit_log.read_all() == [{"step": step} for step in range(10)]
