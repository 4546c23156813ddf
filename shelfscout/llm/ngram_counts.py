"""Count every n-gram in a corpus into sharded, hash-keyed tables, without pruning.

For each order, the ``grams`` table stores the count of each n-gram. Below the highest order this is the continuation
count (the number of distinct preceding words); unigrams also store their raw count. The ``contexts`` table stores, for
each context (all words but the last), the sum of those counts and how many of them are 1, 2 and 3 or more.

Each table is aggregated by its own hash key, with map-side partial aggregation before each shuffle, so frequent words
and phrases cause no skew. The aggregated n-grams of one order are the input for its contexts and the next lower order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.arrays import (
    hash_sequences,
    mix64,
    hash_range_partition,
    sort_hashes,
    spans,
    sum_by_key,
)
from shelfscout.llm.hash_arrays import HashArray
from shelfscout.llm.parcels import (
    PAYLOAD_SCHEMA,
    for_each_bucket,
    coalesce_chunks,
    deserialize_records,
    serialize_records,
)
from shelfscout.llm.words import Words, map_texts
from shelfscout.workspace import SHUFFLE_CLEANUP_CONF, materialize, session_settings

_START, _END = mix64(np.arange(2))


class Table(NamedTuple):
    kind: str
    order: int

    @property
    def fields(self) -> int:
        return 4 if self.kind == "contexts" else 2 if self.order == 1 else 1


@dataclass(frozen=True)
class CountTables:
    """N-gram count tables stored in ``folder``, each sharded into ``passes * pass_shards`` files.

    An n-gram, its context and its lower-order suffixes share the same last context word. That word determines which
    pass over the corpus counts them, so only one pass's shuffle data is on disk at a time.
    """

    folder: str
    order: int
    passes: int
    pass_shards: int

    @property
    def shards(self) -> int:
        return self.passes * self.pass_shards

    @property
    def tables(self) -> list[Table]:
        higher_order = [
            Table(kind, order)
            for order in range(2, self.order + 1)
            for kind in ("contexts", "grams")
        ]
        return [Table("grams", 1), *higher_order]

    def address(self, table: Table, shard: int) -> str:
        return f"{self.folder}/{table.kind}-{table.order}/{shard:08d}.arrow"

    def open(self, table: Table, shard: int) -> HashArray:
        return HashArray.open(self.address(table, shard))

    def ngrams(
        self, texts: pa.Array, pass_id: int | None = None
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the n-grams ending at each word or end marker (one array per position) and their count per text."""
        words = Words.of(texts)
        padded, starts = words.padded(self.order - 1, 1, _START)
        padded[starts + words.counts] = _END
        ngram_ends = spans(starts, words.counts + 1)
        if pass_id is not None:
            ngram_ends = ngram_ends[
                hash_range_partition(padded[ngram_ends - 1], self.passes) == pass_id
            ]
        return [
            padded[ngram_ends - offset] for offset in reversed(range(self.order))
        ], words.counts + 1

    def keys(self, table: Table, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the hash keys of the n-grams' suffixes in ``table``. The high bits encode the pass."""
        if table.order == 1:
            return ngrams[-1]
        hashes = hash_sequences(
            ngrams[-table.order : -1 if table.kind == "contexts" else None]
        )
        pass_bits = self.passes.bit_length() - 1
        return hashes >> pass_bits | ngrams[-2] & ~(~np.uint64(0) >> pass_bits)

    def count(self, docs: DataFrame) -> None:
        """Count the n-grams in the ``text`` column of ``docs`` and write all tables."""
        with session_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
            unigram_dfs = [
                materialize(self._count_pass(docs, pass_id))
                for pass_id in range(self.passes)
            ]
            self._sum_order(
                reduce(DataFrame.union, unigram_dfs), 1, range(self.shards)
            ).collect()

    def _count_pass(self, docs: DataFrame, pass_id: int) -> DataFrame:
        def extract_records(texts: pa.Array) -> np.ndarray:
            ngrams, _ = self.ngrams(texts, pass_id)
            return np.vstack([*ngrams, np.ones((2, len(ngrams[0])), np.uint64)])

        def build_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                self._gram_parcels,
                coalesce_chunks(extract_records(batch["text"]) for batch in batches),
            )

        payloads = map_texts(docs, build_payloads, f"{PAYLOAD_SCHEMA}, kind string")
        for order in range(self.order, 1, -1):
            payloads = self._sum_order(
                payloads,
                order,
                range(pass_id * self.pass_shards, (pass_id + 1) * self.pass_shards),
            )
        return payloads

    def _sum_order(self, payloads: DataFrame, order: int, shards: range) -> DataFrame:
        """Write the given shards, including empty ones, of the ``order`` n-grams and the ``order + 1`` contexts."""
        placeholders = payloads.sparkSession.range(
            shards.start, shards.stop, numPartitions=1
        ).select(F.col("id").cast("int").alias("bucket"))
        payloads = payloads.unionByName(placeholders, allowMissingColumns=True)
        return for_each_bucket(
            payloads,
            len(shards),
            partial(self._sum_shard, order),
            f"{PAYLOAD_SCHEMA}, kind string",
        )

    def _sum_shard(
        self, order: int, shard: int, payloads: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        def read_records(kind: str, num_fields: int) -> np.ndarray:
            return deserialize_records(
                payloads.filter(pc.field("kind") == kind), num_fields, np.uint64
            )

        if order < self.order:
            contexts = Table("contexts", order + 1)
            records = read_records("contexts", 1 + contexts.fields)
            keys, _, sums = sum_by_key(records[0], records[1:])
            HashArray.build(keys, sums).write(self.address(contexts, shard))

        grams = Table("grams", order)
        records = read_records("grams", order + 2)
        keys, unique_idx, sums = sum_by_key(
            self.keys(grams, records[:order]), records[order:]
        )
        HashArray.build(keys, sums[: grams.fields], whole_hashes=order == 1).write(
            self.address(grams, shard)
        )
        if order > 1:
            records, (counts, raw_counts) = (
                records[:order].take(unique_idx, axis=1),
                sums,
            )
            yield self._context_parcels(records, counts)
            yield self._gram_parcels(
                np.vstack([records[1:], np.ones_like(counts), raw_counts])
            )

    def _gram_parcels(self, records: np.ndarray) -> pa.RecordBatch:
        """Pre-aggregate and serialize ``records``, each holding an n-gram's words, count and raw count.

        Records within a payload are grouped by first word so that the repeated values compress well.
        """
        ngrams = records[:-2]
        keys, unique_idx, sums = sum_by_key(
            self.keys(Table("grams", len(ngrams)), ngrams), records[-2:]
        )
        shards = hash_range_partition(keys, self.shards)
        shard_bits = self.shards.bit_length()
        _, sort_idx = sort_hashes(
            shards.view(np.uint64) << (64 - shard_bits)
            | ngrams[0, unique_idx] >> shard_bits
        )
        records = np.vstack(
            [ngrams.take(unique_idx[sort_idx], axis=1), sums.take(sort_idx, axis=1)]
        )
        return _with_kind("grams", serialize_records(records, shards, effort=3))

    def _context_parcels(
        self, ngrams: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        count_stats = np.array(
            [counts, counts == 1, counts == 2, counts > 2], np.uint64
        )
        keys, _, sums = sum_by_key(
            self.keys(Table("contexts", len(ngrams)), ngrams), count_stats
        )
        return _with_kind(
            "contexts",
            serialize_records(
                np.vstack([keys, sums]), hash_range_partition(keys, self.shards)
            ),
        )


def _with_kind(kind: str, payloads: pa.RecordBatch) -> pa.RecordBatch:
    return payloads.append_column("kind", pa.repeat(kind, len(payloads)))
