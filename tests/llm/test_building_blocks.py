"""Test word hashing, tokenization, serialization, memory mapping and connected components against plain Python."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from shelfscout.bounded import HOT_KEY_ROWS_SETTING
from shelfscout.llm import shard_files
from shelfscout.llm.arrays import distinct_hashes, sort_hashes
from shelfscout.llm.components import connected_components
from shelfscout.llm.parcels import (
    coalesce_chunks,
    deserialize_records,
    serialize_records,
)
from shelfscout.llm.tokens import TextEncoder, Vocabulary
from shelfscout.llm.words import Words, iter_text_chunks, word_count
from tests.helpers import frame, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    find_connected_components,
    token_ids,
    tokenizer_path,
    words,
)

EDGE_CASE_FRAGMENTS = [
    *"aZé東🙂1'.\x00\x1c\x7f \n\t\r\u0085    　…",
    "'s",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=9)).map("".join),
    min_size=1,
)


def assert_word_hashes_are_one_to_one(texts: list[str | None]) -> None:
    actual = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = list(map(words, texts))
    assert actual.counts.tolist() == list(map(len, expected))
    pairs = set(zip(actual.hashes.tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_one_to_one(texts):
    assert_word_hashes_are_one_to_one(texts)


def test_last_byte_affects_hash_at_any_word_length():
    assert_word_hashes_are_one_to_one(
        [
            *EDGE_CASE_TEXTS,
            *("x" * length + end for length in range(80) for end in "aAb"),
        ]
    )


def test_spark_word_count_matches_reference(spark):
    counts_df = frame(spark, DOCS_SCHEMA, list(enumerate(EDGE_CASE_TEXTS))).select(
        "doc_id", word_count("text")
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len(words(text))) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_chunking_preserves_whole_texts():
    chunks = list(
        iter_text_chunks([pa.record_batch({"text": EDGE_CASE_TEXTS})], size=1000)
    )
    assert len(chunks) > 2
    assert [
        text for chunk in chunks for text in chunk["text"].to_pylist()
    ] == EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("name", "cuts"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_whole_text_tokenization(spark, name, cuts):
    vocabulary = Vocabulary.load(spark, tokenizer_path(name))
    assert vocabulary.cuts_at_spaces == cuts
    encoder = TextEncoder(vocabulary)

    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            token_ids(text, name) for text in texts
        ]

    assert_ids_match(EDGE_CASE_TEXTS)
    settings(deadline=None, max_examples=300)(given(TEXTS)(assert_ids_match))()


@given(
    st.lists(st.integers(-9, 9) | st.integers(-(1 << 63), (1 << 63) - 1)),
    st.sampled_from([np.int64, np.uint64]),
)
def test_hash_sort_is_stable_even_when_only_low_bits_differ(values, dtype):
    hashes = np.array(values, np.int64).view(dtype)
    np.testing.assert_equal(
        sort_hashes(hashes), (np.sort(hashes), np.argsort(hashes, kind="stable"))
    )
    np.testing.assert_equal(
        distinct_hashes(hashes), np.unique(hashes, return_inverse=True)
    )


def test_serialization_round_trips_all_integer_widths():
    boundary_values = [
        0,
        255,
        256,
        65_535,
        65_536,
        (1 << 32) - 1,
        1 << 32,
        -1,
        -(1 << 63),
    ]
    records = np.array([[0, value, 1] for value in boundary_values])
    np.testing.assert_equal(
        deserialize_records(
            serialize_records(records, np.array([5, 2, 5])), len(boundary_values)
        ),
        records[:, [1, 0, 2]],
    )


def test_serialization_partitions_records_by_bucket():
    records = np.random.default_rng(0).integers(-(2**63), 2**63, (3, 1000))
    chunks = list(coalesce_chunks(np.array_split(records, 10, axis=1), least=250))
    serialized = pa.Table.from_batches(
        [serialize_records(chunk, chunk[0] % 7) for chunk in chunks]
    )
    assert len(chunks) == 4
    for bucket in range(7):
        bucket_records = deserialize_records(
            serialized.filter(np.asarray(serialized["bucket"]) == bucket), 3
        )
        assert (bucket_records == records[:, records[0] % 7 == bucket]).all()


def test_remote_arrays_are_memory_mapped_from_local_copy(tmp_path, monkeypatch):
    store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        shard_files, "_locate", lambda uri: (store, uri.removeprefix("store://"))
    )
    shard_files.write_arrays(
        "store://model/0.arrow", {"keys": np.arange(5), "none": np.zeros(0, np.uint8)}
    )
    mapped = shard_files.map_arrays("store://model/0.arrow")
    assert {name: values.tolist() for name, values in mapped.items()} == {
        "keys": [0, 1, 2, 3, 4],
        "none": [],
    }


def test_shard_writes_are_atomic_and_idempotent(tmp_path):
    with pytest.raises(ConnectionError), shard_files.published(
        f"file:{tmp_path}/shard"
    ) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "shard").exists()
    for _ in range(2):
        with shard_files.published(f"file:{tmp_path}/shard") as stream:
            stream.write(b"whole")
    assert (tmp_path / "shard").read_bytes() == b"whole"


@pytest.mark.parametrize("task_links", [100_000, 15])
def test_connected_components_handles_chains_stars_and_degenerate_edges(
    spark, configure, task_links
):
    configure({HOT_KEY_ROWS_SETTING: task_links})
    chain = random.Random(0).sample(range(-20, 40), 60)
    edges = [
        *pairwise(chain),
        *((200, leaf) for leaf in range(100, 140)),
        (7, 7),
        (500, 500),
        (301, 300),
        (300, 301),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        frame(spark, "node bigint, other bigint", [*edges, (None, 1)])
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
