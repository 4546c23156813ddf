"""Tests that the token store round-trips token IDs through both key lookups and sequential reads."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfscout.llm import jobs
from shelfscout.llm.perfect_hash import PerfectHash
from shelfscout.llm.token_store import TokenStore
from shelfscout.llm.tokens import Vocabulary
from shelfscout.sources.tables import table_path
from tests.helpers import frame, collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, token_ids


@pytest.mark.parametrize("count", [0, 1, 2, 63, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(count))
    assert (
        8 * (perfect_hash.bits.nbytes + perfect_hash.ranks.nbytes) <= 6 * count + 1000
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_edge_case_documents_round_trip_by_key_and_in_key_order(spark, tmp_path):
    texts = {(-1) ** i * i**9: text for i, text in enumerate(EDGE_CASE_TEXTS * 2)}
    rows = [
        *texts.items(),
        (None, "no key"),
        (-1, ""),
        (-1, "a larger text under the same key"),
    ]
    docs = (
        frame(spark, DOCS_SCHEMA, rows)
        .withColumns({"shard": F.lit("clash"), "offset": F.lit(None)})
        .repartition(3)
    )
    TokenStore.write(
        docs,
        Vocabulary.load(spark),
        str(tmp_path),
        shard_text_bytes=200_000,
        bucket_keys=8,
    )
    store = TokenStore.open(spark, str(tmp_path))
    expected = {key: token_ids(texts[key]) for key in sorted(texts)}

    shards = sorted((tmp_path / "ids").iterdir())
    assert len(shards) > 1 and store.buckets > 1
    assert np.frombuffer(
        b"".join(shard.read_bytes() for shard in shards), "<u2"
    ).tolist() == sum(expected.values(), [])
    assert {key: store.get(key).tolist() for key in texts} == expected
    assert all(store.get(missing_key) is None for missing_key in range(1000, 1300))

    lookup_keys = list(expected)[::3]
    start_offsets = dict(
        zip(expected, accumulate(map(len, expected.values()), initial=0))
    )
    lookup_df = frame(
        spark,
        "doc_id bigint",
        [(key,) for key in [*lookup_keys, *lookup_keys, None, 77]],
    )
    assert collect_sorted_rows(
        store.fetch(lookup_df).select("doc_id", "start", "ids")
    ) == [
        (key, start_offsets[key], np.array(expected[key], "<u4").tobytes())
        for key in lookup_keys
    ]


def test_supports_string_keys_and_token_ids_above_uint16(spark):
    docs = frame(
        spark, "doc_id string, text string", [("crawl/é", "first"), ("", "second")]
    )
    store = TokenStore.write(docs, Vocabulary.load(spark, end_id=70_000))
    assert store.get("crawl/é").tolist() == [*token_ids("first")[:-1], 70_000]
    assert collect_sorted_rows(store.locate(docs).select("doc_id", "start")) == [
        ("", 0),
        ("crawl/é", 2),
    ]


def test_empty_store_returns_no_results_and_cannot_be_overwritten(spark, tmp_path):
    write_args = frame(spark, DOCS_SCHEMA, []), Vocabulary.load(spark), str(tmp_path)
    store = TokenStore.write(*write_args)
    assert store.get(1) is None and store.fetch(spark.range(3).toDF("doc_id")).isEmpty()
    with pytest.raises(FileExistsError):
        TokenStore.write(*write_args)


def test_job_reports_every_stored_document(spark, small_tables):
    docs = pq.read_table(table_path(small_tables, "documents")).sort_by("doc_id")
    token_arrays = [
        np.array(token_ids(text), "<u4") for text in docs["text"].to_pylist()
    ]
    start_offsets = accumulate(map(len, token_arrays), initial=0)
    expected = zip(
        docs["doc_id"].to_pylist(),
        start_offsets,
        map(len, token_arrays),
        map(zlib.crc32, token_arrays),
    )
    assert collect_sorted_rows(
        jobs.stored_token_ids(spark, small_tables).drop("shard", "offset")
    ) == list(expected)
