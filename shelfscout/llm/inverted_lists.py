"""Posting lists (inverted lists) for the word shingles of a corpus, grouped by document.

A shingle's posting list holds the documents that contain it. Single-document lists contribute no overlap and are
dropped. Identical lists are merged and weighted by their number of shingles. A document that shares a thousand
shingles with its duplicate therefore has a single list, and overlaps are computed as sums of weights.

Very frequent shingles (hot keys) are never grouped. Each is assigned to its documents as a list of weight 1, which
avoids a shuffle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.bounded import get_hot_key_rows
from shelfscout.llm.arrays import (
    lengths_to_offsets,
    hash_sequences,
    run_bounds,
    mix64,
    hash_range_partition,
    sort_hashes,
    spans,
    sum_by_key,
)
from shelfscout.llm.parcels import (
    PAYLOAD_SCHEMA,
    bucket_count,
    for_each_bucket,
    coalesce_chunks,
    deserialize_records,
    serialize_records,
)
from shelfscout.llm.words import TYPICAL_WORD_BYTES, Words, corpus_size, map_texts
from shelfscout.matrices import to_lists
from shelfscout.operators.skew import MAX_HOT_KEYS

SCHEMA = (
    "doc_id bigint, n_shingles bigint, lists array<bigint>, weights array<int>, "
    "n_probed int, n_indexed int, anchor bigint"
)

# Each entry is (doc_id, list ID, weight, list length). Three length values are reserved as sentinels.
_FIELDS = 4
_SET_SIZE = -1
_NOT_GATHERED = 0
_VERY_LONG = 1 << 40

_SAMPLES_PER_FREQUENT_SHINGLE = 30


@dataclass(frozen=True)
class Similarity:
    """A Jaccard threshold: two sets of ``words``-word shingles match if their similarity is at least ``percent``."""

    percent: int = 75
    words: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.words < 1:
            raise ValueError(
                f"A similarity needs 1 to 100 percent and a word at least, not {self}."
            )

    def required_overlap(self, size, other_size):
        """Return the minimum overlap for sets of these sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def smallest_partner(self, size):
        """Return the minimum size of a matching set, which is also the minimum overlap for any match."""
        return -(-self.percent * size // 100)

    def largest_partner(self, size, overlap):
        """Return the maximum size of a set that can match with the given overlap."""
        return overlap * (100 + self.percent) // self.percent - size


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the number of hashes per text."""
    words = Words.of(texts)
    padded, text_starts = words.padded(0, shingle_size - 1, np.uint64(0))
    counts = np.maximum(words.counts - (shingle_size - 1), words.counts > 0)
    num_windows = len(padded) - (shingle_size - 1)
    shingles = hash_sequences(padded[i : i + num_windows] for i in range(shingle_size))[
        spans(text_starts, counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices].view(np.int64), np.diff(
        np.searchsorted(distinct_indices, offsets)
    )


def lists_by_document(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the shingle count and weighted posting lists of each (doc_id, text) row. doc_id must be unique.

    Lists are sorted by length, in the same order for all documents. This enables prefix filtering: a matching pair's
    first shared list is among the first ``n_probed`` of the larger document and the first ``n_indexed`` of the
    smaller. ``anchor`` is a weighted MinHash of all but the rarest lists, so near-duplicates usually share it despite
    their edits. Documents with too few shared shingles for any match get no lists.
    """
    spark = docs.sparkSession
    num_docs, num_bytes = corpus_size(docs)
    num_buckets = bucket_count(spark, num_docs + num_bytes / TYPICAL_WORD_BYTES)
    hot_shingles = spark.sparkContext.broadcast(
        _frequent_shingles(docs, num_docs, similarity.words)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_chunks(
            _postings(batch, similarity.words, hot_shingles.value) for batch in batches
        ):
            doc_ids, shingles, _, lengths = entries
            yield serialize_records(
                entries,
                hash_range_partition(
                    mix64(np.where(lengths == _NOT_GATHERED, shingles, doc_ids)),
                    num_buckets,
                ),
            )

    def merge_postings(_: int, payloads: pa.Table) -> Iterator[pa.RecordBatch]:
        entries = _merge_lists(deserialize_records(payloads, _FIELDS))
        yield serialize_records(
            entries, hash_range_partition(mix64(entries[0]), num_buckets)
        )

    def build_documents(_: int, payloads: pa.Table) -> Iterator[pa.RecordBatch]:
        yield _build_document_batch(deserialize_records(payloads, _FIELDS), similarity)

    by_document = for_each_bucket(
        map_texts(docs, emit_postings, PAYLOAD_SCHEMA),
        num_buckets,
        merge_postings,
        PAYLOAD_SCHEMA,
    )
    return for_each_bucket(by_document, num_buckets, build_documents, SCHEMA)


def _frequent_shingles(docs: DataFrame, num_docs: int, shingle_size: int) -> np.ndarray:
    """Return the sorted shingles that are too frequent for one task. Sampling error affects only performance."""
    hot_key_rows = get_hot_key_rows(docs.sparkSession)
    if num_docs <= hot_key_rows:
        return np.zeros(0, np.int64)

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"shingle": shingle_sets(batch["text"], shingle_size)[0]})
            for batch in batches
        )

    min_count = min(_SAMPLES_PER_FREQUENT_SHINGLE, hot_key_rows)
    counts = (
        map_texts(
            docs.sample(min_count / hot_key_rows, seed=0),
            extract_shingles,
            "shingle bigint",
        )
        .groupBy("shingle")
        .count()
    )
    hot_shingles = (
        counts.where(F.col("count") >= min_count)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return np.sort(hot_shingles.toArrow()["shingle"])


def _postings(
    docs: pa.RecordBatch, shingle_size: int, hot_shingles: np.ndarray
) -> np.ndarray:
    """Build one entry per (document, shingle) pair, plus one per document holding its shingle count."""
    shingles, sizes = shingle_sets(docs["text"], shingle_size)
    doc_ids = np.asarray(docs["doc_id"])
    entries = np.empty((_FIELDS, len(docs) + len(shingles)), np.int64)
    size_entries = entries[:, : len(docs)]
    postings = entries[:, len(docs) :]
    size_entries[0], size_entries[1], size_entries[2], size_entries[3] = (
        doc_ids,
        0,
        sizes,
        _SET_SIZE,
    )
    postings[0], postings[1], postings[2], postings[3] = (
        doc_ids.repeat(sizes),
        shingles,
        1,
        _NOT_GATHERED,
    )
    if len(hot_shingles):
        postings[
            3,
            hot_shingles.take(np.searchsorted(hot_shingles, shingles), mode="clip")
            == shingles,
        ] = _VERY_LONG
    return entries


def _merge_lists(entries: np.ndarray) -> np.ndarray:
    """Merge identical posting lists, keyed by a hash of their documents. Requires all entries of each grouped shingle."""
    needs_grouping = entries[3] == _NOT_GATHERED
    doc_ids = entries[0, needs_grouping]
    shingles = entries[1, needs_grouping]
    shingles, order = sort_hashes(shingles)
    bounds = run_bounds(shingles)
    shared = np.flatnonzero(np.diff(bounds) > 1)
    lengths = bounds[shared + 1] - bounds[shared]
    members = doc_ids[order[spans(bounds[shared], lengths)]]
    starts = lengths_to_offsets(lengths)[:-1]
    list_ids = np.add.reduceat(mix64(members), starts).view(np.int64)
    list_ids, first_indices, weights = np.unique(
        list_ids, return_index=True, return_counts=True
    )
    lengths = lengths[first_indices]
    merged = np.vstack(
        [
            members[spans(starts[first_indices], lengths)],
            np.repeat([list_ids, weights, lengths], lengths, axis=1),
        ]
    )
    return np.hstack([entries[:, ~needs_grouping], merged])


def _build_document_batch(
    entries: np.ndarray, similarity: Similarity
) -> pa.RecordBatch:
    size_entries = entries[:, entries[3] == _SET_SIZE]
    entries = entries[:, entries[3] != _SET_SIZE]
    doc_ids, _, sizes, _ = size_entries[:, np.argsort(size_entries[0])]
    _, first_indices, (weights,) = sum_by_key(
        hash_sequences(mix64(entries[:2])), entries[2:3]
    )
    rows, list_ids, lengths = (
        np.searchsorted(doc_ids, entries[0, first_indices]),
        entries[1, first_indices],
        entries[3, first_indices],
    )

    can_match = np.bincount(rows, weights, len(sizes)) >= similarity.smallest_partner(
        sizes
    )
    selected = np.flatnonzero(can_match[rows])
    selected = selected[
        np.lexsort((list_ids[selected], lengths[selected], rows[selected]))
    ]
    rows, list_ids, weights = rows[selected], list_ids[selected], weights[selected]

    counts = np.bincount(rows, minlength=len(sizes))
    prefix_sums = lengths_to_offsets(weights)
    ends = np.cumsum(counts)
    suffix_weights = prefix_sums[ends[rows]] - prefix_sums[:-1]

    def compute_prefix_lengths(min_overlaps: np.ndarray) -> np.ndarray:
        return np.bincount(
            rows[suffix_weights >= min_overlaps[rows]], minlength=len(sizes)
        ).astype(np.int32)

    n_probed = compute_prefix_lengths(similarity.smallest_partner(sizes))
    is_rare = spans(0, counts) < n_probed[rows] - 1
    sampling_keys = np.where(is_rare, -1, (mix64(list_ids) / 2.0**64) ** (1 / weights))
    anchors = np.zeros(len(sizes), np.int64)
    anchors[counts > 0] = list_ids[
        np.lexsort((sampling_keys, rows))[ends[counts > 0] - 1]
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "lists": to_lists(list_ids, counts),
            "weights": to_lists(weights.astype(np.int32), counts),
            "n_probed": n_probed,
            "n_indexed": compute_prefix_lengths(
                similarity.required_overlap(sizes, sizes)
            ),
            "anchor": anchors,
        }
    )
