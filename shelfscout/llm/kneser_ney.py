"""Word-level language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

    p(word | context) = (count - discount(count) + discounts of the context * p(word | shorter context)) / total

Unigrams are interpolated with a uniform distribution over the vocabulary plus one unknown word. A text is tokenized
into its words plus an end token, with start tokens as the initial context. A null text is treated as empty. Each row
is a separate text regardless of its id, so duplicate rows are counted each time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cache, lru_cache
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.llm.arrays import (
    distinct_hashes,
    hash_sequences,
    run_bounds,
    hash_range_partition,
    spans,
)
from shelfscout.llm.ngram_counts import CountTables, Table
from shelfscout.llm.parcels import (
    BUCKET_RECORDS,
    PAYLOAD_SCHEMA,
    bucket_count,
    for_each_bucket,
    deserialize_records,
    serialize_records,
)
from shelfscout.llm.shard_files import is_mounted, resolve_empty_folder
from shelfscout.llm.words import TYPICAL_WORD_BYTES, corpus_size, map_texts
from shelfscout.matrices import rows_by_value
from shelfscout.sources import files
from shelfscout.workspace import materialize

# Discounts for counts of 0, 1, 2 and 3+, used when a corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# About 25 GB of tables. Larger models are not memory-mapped in full by every worker.
MAX_MAPPED_SHARDS = 4096

# Enough text per batch to amortize the cost of accessing every shard.
_SCORING_CHUNK_BYTES = 4 << 20
_SEGMENT_TOKENS = 4096

_SCORE_COLUMNS = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}
_SCORE_SCHEMA = ", ".join(map(" ".join, _SCORE_COLUMNS.items()))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``discounts`` has one row per order; ``root`` is the context-table row for the empty context."""

    counts: CountTables
    discounts: Sequence[Sequence[float]]
    root: Sequence[int]
    train_tokens: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        order: int = 3,
        passes: int = 4,
        shard_tokens: int = BUCKET_RECORDS,
    ) -> LanguageModel:
        """Count the n-grams in ``text`` and write the model to a new folder. Empty input gives an empty vocabulary.

        ``passes`` must be a power of two. More passes trade extra scans for less disk and do not change the model.
        """
        if order < 2 or passes.bit_count() != 1:
            raise ValueError(
                f"The order must be 2 or more and the passes a power of two, not {order} and {passes}."
            )
        spark = docs.sparkSession
        docs = docs.select("text")
        num_tokens = _estimate_token_count(docs)
        while passes > 1 and num_tokens < passes * shard_tokens * 2:
            passes //= 2
        shards_per_pass = bucket_count(spark, ceil(num_tokens / passes), shard_tokens)
        counts = CountTables(
            resolve_empty_folder(spark, folder), order, passes, shards_per_pass
        )
        counts.count(docs)
        stats = _stats_by_order(spark, counts)
        singletons, doubletons, _, _, vocab_size, total, train_tokens = stats[0]
        root = [total, singletons, doubletons, vocab_size - singletons - doubletons]
        model = cls(
            counts, [estimate_discounts(row[:4]) for row in stats], root, train_tokens
        )
        files.write_json(spark, f"{counts.folder}/model.json", asdict(model))
        return model

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a saved model. Raises FileNotFoundError if training did not complete."""
        saved = files.read_json(spark, f"{folder}/model.json")
        return cls(
            **saved
            | {
                "counts": CountTables(
                    **saved["counts"] | {"folder": files.qualify_path(spark, folder)}
                )
            }
        )

    @property
    def vocabulary(self) -> int:
        """The number of distinct training tokens."""
        return sum(self.root[1:])

    def score(
        self, docs: DataFrame, most_mapped_shards: int = MAX_MAPPED_SHARDS
    ) -> DataFrame:
        """Return doc_id, n_tokens, n_known (seen in training), base_score, score and perplexity for each row.

        ``score`` is the log10 probability of the whole ``text``. ``base_score`` is the same under a unigram model
        with add-one smoothing. Other columns are ignored.

        Workers memory-map the whole model and score their partitions without a shuffle. If the model is too large for
        that, or not on a mounted file system, the lookups are shuffled to tasks that map one shard at a time.
        """
        docs = docs.select("doc_id", "text")
        can_mmap = (
            is_mounted(self.counts.folder) and self.counts.shards <= most_mapped_shards
        )
        scored = self._score_in_place(docs) if can_mmap else self._score_by_shard(docs)
        return scored.withColumn(
            "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
        )

    def _score_in_place(self, docs: DataFrame) -> DataFrame:
        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            open_shard = cache(self.counts.open)

            def look_up_terms(table: Table, ngrams: list[np.ndarray]) -> np.ndarray:
                keys, inverse = distinct_hashes(self.counts.keys(table, ngrams))
                shards = hash_range_partition(keys, self.counts.shards)
                ranges = pairwise(run_bounds(shards))
                counts = [
                    open_shard(table, int(shards[start])).look_up(keys[start:end])
                    for start, end in ranges
                ]
                return self._terms(table, np.hstack(counts)).take(inverse, axis=1)

            for batch in batches:
                ngrams, lengths = self.counts.ngrams(batch["text"])
                terms = (look_up_terms(table, ngrams) for table in self.counts.tables)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **self._figures(terms, lengths)}
                )

        return map_texts(
            docs,
            score_batches,
            f"doc_id {docs.dtypes[0][1]}, {_SCORE_SCHEMA}",
            _SCORING_CHUNK_BYTES,
        )

    def _score_by_shard(self, docs: DataFrame) -> DataFrame:
        """Score by shuffling a (row, place, key) request per token and table; each returns (table, row, place, terms).

        Requests are processed as a stream, so Spark can split the skewed shard of a frequent word across tasks.
        """
        docs = materialize(docs.withColumn("row", F.monotonically_increasing_id()))
        tables = self.counts.tables
        num_buckets = bucket_count(
            docs.sparkSession, len(tables) * _estimate_token_count(docs)
        )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ngrams, lengths = self.counts.ngrams(batch["text"])
                row_ids = np.asarray(batch["row"]).repeat(lengths)
                positions = spans(0, lengths)
                for table_id, table in enumerate(tables):
                    keys = self.counts.keys(table, ngrams)
                    file_ids = (
                        hash_range_partition(keys, self.counts.shards) * len(tables)
                        + table_id
                    )
                    yield serialize_records(
                        np.vstack([row_ids, positions, keys.view(np.int64)]), file_ids
                    )

        def look_up_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            open_shard = lru_cache(1)(self.counts.open)
            for batch in batches:
                for file_id, payload_indices in rows_by_value(
                    np.asarray(batch["bucket"])
                ):
                    shard, table_id = divmod(file_id, len(tables))
                    row_ids, positions, keys = deserialize_records(
                        batch.take(payload_indices), 3, np.uint64
                    )
                    terms = self._terms(
                        tables[table_id],
                        open_shard(tables[table_id], shard).look_up(keys),
                    )
                    results = np.vstack(
                        [
                            np.full_like(row_ids, table_id),
                            row_ids,
                            positions,
                            terms[[0, -1]].view(np.uint64),
                        ]
                    )
                    yield serialize_records(
                        results,
                        hash_range_partition(
                            hash_sequences([row_ids, positions // _SEGMENT_TOKENS]),
                            num_buckets,
                        ),
                    )

        def score_bucket(_: int, payloads: pa.Table) -> Iterator[pa.RecordBatch]:
            results = deserialize_records(payloads, 5)
            by_table = np.hsplit(results[:, np.lexsort(results[2::-1])], len(tables))
            row_ids, lengths = np.unique(by_table[0][1], return_counts=True)
            terms = (
                np.ascontiguousarray(records[3:]).view(np.float64)
                for records in by_table
            )
            yield pa.record_batch({"row": row_ids, **self._figures(terms, lengths)})

        requests = (
            map_texts(docs, build_requests, PAYLOAD_SCHEMA)
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket")
        )
        results = requests.mapInArrow(look_up_terms, PAYLOAD_SCHEMA)
        partial_scores = for_each_bucket(
            results, num_buckets, score_bucket, f"row bigint, {_SCORE_SCHEMA}"
        )
        totals = partial_scores.groupBy("row").agg(
            *(F.sum(name).alias(name) for name in _SCORE_COLUMNS)
        )
        return docs.select("row", "doc_id").join(totals, "row").drop("row")

    def _terms(self, table: Table, counts: np.ndarray) -> np.ndarray:
        """Return each context's total and discount mass, or each n-gram's discounted count (and raw unigram counts)."""
        discounts = np.array(self.discounts[table.order - 1])
        terms = counts[:2].astype(np.float64)
        if table.kind == "contexts":
            terms[1] = (
                discounts[1] * counts[1]
                + discounts[2] * counts[2]
                + discounts[3] * counts[3]
            )
        else:
            terms[0] -= discounts.take(counts[0], mode="clip")
        return terms

    def _figures(
        self, terms: Iterator[np.ndarray], lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Sum the score columns over token runs of the given ``lengths``, using each table's ``_terms`` in order."""
        discounted_counts, raw_counts = next(terms)
        root = self._terms(Table("contexts", 1), np.array(self.root)[:, None])
        probs = _interpolate(
            root,
            discounted_counts,
            np.full(len(discounted_counts), 1 / (self.vocabulary + 1)),
        )
        for context in terms:
            probs = _interpolate(context, next(terms)[0], probs)
        base_probs = (raw_counts + 1) / (self.train_tokens + self.vocabulary + 1)
        starts = np.cumsum(lengths) - lengths
        return {
            "n_tokens": lengths,
            "n_known": np.add.reduceat(raw_counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(base_probs), starts),
            "score": np.add.reduceat(np.log10(probs), starts),
        }


def estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts of 1, 2, 3 and 4."""
    if all(counts_of_counts):
        n1, n2 = counts_of_counts[:2]
        pairs = enumerate(pairwise(counts_of_counts), start=1)
        estimates = [
            count - (count + 1) * n1 / (n1 + 2 * n2) * n_next / n_curr
            for count, (n_curr, n_next) in pairs
        ]
        if min(estimates) > 0:
            return [0.0, *estimates]
    return list(FALLBACK_DISCOUNTS)


def _interpolate(
    context: np.ndarray, discounted_counts: np.ndarray, lower_probs: np.ndarray
) -> np.ndarray:
    """Interpolate with the lower-order probabilities in place. Unseen contexts keep their value in ``lower_probs``."""
    total, discount_mass = context
    return np.divide(
        discounted_counts + discount_mass * lower_probs,
        total,
        out=lower_probs,
        where=total > 0,
    )


def _estimate_token_count(docs: DataFrame) -> float:
    num_rows, num_bytes = corpus_size(docs)
    return num_rows + num_bytes / TYPICAL_WORD_BYTES


def _stats_by_order(spark: SparkSession, counts: CountTables) -> list[list[int]]:
    """Return per order: counts of counts 1 to 4, the number of n-grams, and the sums of their first and last fields."""

    def read_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for order in range(1, counts.order + 1):
                table = counts.open(Table("grams", order), shard)
                values = table.distinct_counts[[0, -1]]
                histogram = np.bincount(table.codes, minlength=values.shape[1])
                yield pa.record_batch(
                    [np.full_like(histogram, order), histogram, *values],
                    ["n", "grams", "c", "plain"],
                )

    histograms = spark.range(counts.shards).mapInArrow(
        read_histograms, "n bigint, grams bigint, c bigint, plain bigint"
    )
    exprs = [
        *(f"if(c = {count}, grams, 0)" for count in range(1, 5)),
        "grams",
        "grams * c",
        "grams * plain",
    ]
    sums = histograms.groupBy("n").agg(*(F.sum(F.expr(expr)) for expr in exprs))
    return [list(row[1:]) for row in sorted(sums.collect())]
