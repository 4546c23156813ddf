"""Approximate nearest neighbour search by inner product, using cross-polytope LSH with exact reranking.

Queries are compared with the vectors in the buckets they probe. Skewed buckets are split into tiles along both the
query and vector sides. Each tile emits only the top k per query, so candidate pairs are never materialized as rows.
Only the first few of many identical vectors can be hits, so the rest are pruned before tiling to avoid quadratic cost.

Null, empty, zero and non-finite vectors are dropped, as are rows with a null id. Rows are deduplicated by id, keeping
the smallest vector. Vectors of different dimensions are never compared. Other columns are ignored.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.bounded import broadcast_if_few_rows
from shelfscout.llm.arrays import run_bounds, mix64, hash_range_partition, spans
from shelfscout.llm.cross_polytope import CrossPolytopes
from shelfscout.llm.parcels import (
    PAYLOAD_SCHEMA,
    bucket_count,
    for_each_bucket,
    deserialize_records,
    serialize_records,
)
from shelfscout.llm.vectors import to_unit_matrix, is_valid_vector, most_common_width
from shelfscout.matrices import pair_dots, chunk_slices, to_matrix, to_vectors
from shelfscout.operators.ordering import top_k_per_group
from shelfscout.operators.skew import lookup_join
from shelfscout.operators.unique import deduplicate_by_key
from shelfscout.sources import files
from shelfscout.workspace import materialize, materialize_with_total

logger = logging.getLogger(__name__)

HITS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_CHUNK_ELEMENTS = 1 << 20
_TILE_ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class PolytopeIndex:
    """Cross-polytope LSH index. ``rows`` holds every valid (vec_id, embedding) with its ``buckets``, one per table."""

    rows: DataFrame
    family: CrossPolytopes
    tile_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        tables: int = 8,
        bucket_rows: int = 256,
        tile_rows: int = 2048,
        seed: int = 0,
    ) -> PolytopeIndex:
        """Hash all vectors, sizing the tables so that a bucket holds one to two times ``bucket_rows`` rows."""
        valid_df, count = materialize_with_total(
            _distinct_valid_vectors(vectors, "vec_id"), F.lit(1)
        )
        family = CrossPolytopes(
            most_common_width(valid_df),
            tables,
            max((count // bucket_rows).bit_length() - 1, 4),
            seed,
        )
        return cls(
            materialize(_with_buckets(valid_df, family.width, family.buckets)),
            family,
            tile_rows,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PolytopeIndex:
        """Load a saved index. Raises FileNotFoundError if it is missing or incomplete."""
        metadata = files.read_json(spark, f"{path}/index.json")
        rows = spark.read.schema(metadata["schema"]).parquet(f"{path}/rows")
        return cls(rows, CrossPolytopes(**metadata["family"]), metadata["tile_rows"])

    def save(self, path: str) -> None:
        """Write the index to a new directory so that later searches can skip rehashing the vectors."""
        self.rows.write.parquet(f"{path}/rows")
        metadata = {
            "family": asdict(self.family),
            "tile_rows": self.tile_rows,
            "schema": self.rows.schema.toDDL(),
        }
        files.write_json(self.rows.sparkSession, f"{path}/index.json", metadata)

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        recall: float = 0.96,
        sample_queries: int = 256,
    ) -> DataFrame:
        """Return the approximate top ``k`` for each (query_id, embedding): query_id, 1-based rank, vec_id and score.

        The score is the double-precision inner product of the input vectors. Ties go to the smaller vec_id, and a
        query never matches the vector with its own id. A query with fewer than ``k`` candidates in its buckets falls
        back to brute force, so it returns fewer than ``k`` hits only if there are too few eligible vectors.

        ``probes`` is the number of probes per table. If omitted, it is tuned with ``probes_for_recall``.
        """
        queries = materialize(_distinct_valid_vectors(queries, "query_id"))
        index = self.for_top(k)
        probes = probes or index.probes_for_recall(queries, k, recall, sample_queries)
        bucketed_queries = _with_buckets(
            queries, self.family.width, partial(self.family.probes, count=probes)
        )
        hits = materialize(
            self._best_in_buckets(index.rows, materialize(bucketed_queries), k)
        )
        complete_ids = hits.where(F.col("rank") == k).select("query_id")
        fallback_queries, count = materialize_with_total(
            queries.join(complete_ids, "query_id", "left_anti"), F.lit(1)
        )
        if not count:
            return hits
        return hits.join(complete_ids, "query_id", "left_semi").union(
            index._compare_all(fallback_queries, k)
        )

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact top ``k`` in the same format as ``search``, using tiled brute force."""
        return self.for_top(k)._compare_all(
            materialize(_distinct_valid_vectors(queries, "query_id")), k
        )

    def for_top(self, k: int) -> PolytopeIndex:
        """Return an index without the duplicate vectors that can never rank in a query's top ``k``.

        Each group of identical vectors keeps its ``k + 1`` smallest ids, since one of them may be the query's own.
        """
        hashed = self.rows.withColumn("content", F.xxhash64("embedding"))
        hot_keys = (
            hashed.groupBy("content")
            .count()
            .where(F.col("count") > k + 1)
            .select("content")
        )
        hot_keys, count = materialize_with_total(hot_keys, F.lit(1))
        if not count:
            return self
        duplicates, others = (
            lookup_join(hashed, hot_keys, "content", how)
            for how in ("left_semi", "left_anti")
        )
        retained = materialize(
            top_k_per_group(duplicates, ["embedding"], ["vec_id"], k + 1).drop("rank")
        )
        return replace(self, rows=others.unionByName(retained).drop("content"))

    def probes_for_recall(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int
    ) -> int:
        """Return the minimum number of probes per table that reaches ``recall`` on a sample of valid queries."""
        sample = materialize(
            queries.orderBy(F.xxhash64("query_id")).limit(sample_queries)
        )
        ground_truth = broadcast_if_few_rows(
            self._compare_all(sample, k), k * sample_queries
        )
        neighbours = (
            self.rows.join(ground_truth, "vec_id")
            .select("query_id", "buckets")
            .toArrow()
        )
        if not len(neighbours):
            return 1
        query_table = sample.toArrow().sort_by("query_id")
        unit_vectors = to_unit_matrix(query_table["embedding"], self.family.width)
        query_idx = np.searchsorted(query_table["query_id"], neighbours["query_id"])
        buckets = to_matrix(neighbours["buckets"], self.family.tables, None)
        min_hits = ceil(recall * len(neighbours))
        min_probes = np.full(len(neighbours), np.inf)
        limit = 1
        while (
            np.isfinite(min_probes).sum() < min_hits and limit < 1 << self.family.bits
        ):
            limit *= 8
            for i in np.unique(query_idx[np.isinf(min_probes)]):
                is_match = (
                    self.family.probes(unit_vectors[[i]], limit)
                    == buckets[query_idx == i, :, None]
                ).any(axis=1)
                min_probes[query_idx == i] = np.where(
                    is_match.any(axis=1), is_match.argmax(axis=1) + 1, np.inf
                )
        probes = int(np.sort(min_probes)[min_hits - 1])
        logger.info(
            "%d probes per table reach a recall of %.3f on the sample",
            probes,
            np.mean(min_probes <= probes),
        )
        return probes

    def _compare_all(self, queries: DataFrame, k: int) -> DataFrame:
        single_bucket = {"buckets": F.array(F.lit(0).cast("bigint"))}
        return self._best_in_buckets(
            self.rows.withColumns(single_bucket), queries.withColumns(single_bucket), k
        )

    def _best_in_buckets(
        self, vectors: DataFrame, queries: DataFrame, k: int
    ) -> DataFrame:
        spark = vectors.sparkSession
        tagged_dfs = [
            df.selectExpr(
                f"{id_col} AS id",
                "embedding",
                "buckets",
                f"{id_col == 'query_id'} AS is_query",
            )
            for id_col, df in (("vec_id", vectors), ("query_id", queries))
        ]
        entries = DataFrame.union(*tagged_dfs).withColumn(
            "bucket", F.explode("buckets")
        )
        entries = entries.select(
            "id",
            "embedding",
            "is_query",
            F.struct("bucket", F.size("embedding")).alias("place"),
        )
        bucket_sizes = (
            entries.groupBy("place")
            .agg(
                F.count_if(~F.col("is_query")).alias("vectors"),
                F.count_if("is_query").alias("queries"),
            )
            .where("vectors > 0 AND queries > 0")
            .withColumns(
                {
                    f"{side}_parts": F.ceil(F.col(side) / self.tile_rows)
                    for side in ("vectors", "queries")
                }
            )
        )
        bucket_sizes = materialize(bucket_sizes)
        query_rows, vector_rows = bucket_sizes.selectExpr(
            "sum(queries * vectors_parts)", "sum(vectors * queries_parts)"
        ).first()
        num_reducers = bucket_count(spark, k * (query_rows or 0))
        tiled = (
            lookup_join(entries, bucket_sizes.drop("vectors", "queries"), "place")
            .selectExpr(
                "*",
                "pmod(xxhash64(id), if(is_query, queries_parts, vectors_parts)) AS own",
            )
            .selectExpr(
                "*",
                "explode(sequence(0, if(is_query, vectors_parts, queries_parts) - 1)) AS met",
            )
            .selectExpr(
                *entries.columns,
                "if(is_query, array(own, met), array(met, own)) AS tile",
            )
            .repartition(
                bucket_count(
                    spark, (query_rows or 0) + (vector_rows or 0), _TILE_ROWS_PER_TASK
                ),
                "place",
                "tile",
            )
        )

        def rerank(tile: pa.Table) -> pa.Table:
            hits = _top_k_in_tile(
                tile.filter(tile["is_query"]),
                tile.filter(pc.invert(tile["is_query"])),
                k,
            )
            return pa.table(
                serialize_records(
                    hits, hash_range_partition(mix64(hits[0]), num_reducers)
                )
            )

        def merge_hits(_: int, payloads: pa.Table) -> Iterator[pa.RecordBatch]:
            (query_ids, vec_ids, scores), ranks = _top_hits(
                deserialize_records(payloads, 3), k
            )
            columns = [
                query_ids,
                ranks.astype(np.int32) + 1,
                vec_ids,
                scores.view(np.float64),
            ]
            yield pa.record_batch(columns, ["query_id", "rank", "vec_id", "score"])

        return for_each_bucket(
            tiled.groupBy("place", "tile").applyInArrow(rerank, PAYLOAD_SCHEMA),
            num_reducers,
            merge_hits,
            HITS_SCHEMA,
        )


def _distinct_valid_vectors(vectors: DataFrame, id_col: str) -> DataFrame:
    return deduplicate_by_key(
        vectors.select(F.col(id_col).cast("bigint"), "embedding"), id_col
    ).where(is_valid_vector())


def _with_buckets(
    vectors: DataFrame, dim: int, bucket_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def assign_buckets(embeddings: pa.Array) -> pa.Array:
        chunks = chunk_slices(len(embeddings), (1 << 16) // dim)
        bucket_ids = np.concatenate(
            [bucket_fn(to_unit_matrix(embeddings[chunk], dim)) for chunk in chunks]
        )
        return to_vectors(bucket_ids.reshape(len(embeddings), -1))

    return vectors.withColumn("buckets", assign_buckets("embedding"))


def _top_k_in_tile(queries: pa.Table, vectors: pa.Table, k: int) -> np.ndarray:
    """Return each query's top ``k`` vectors as (query_id, vec_id, score bits) records.

    A matrix product may round the scores of identical vectors differently, so it is only used to shortlist
    candidates. These are then rescored in a way that does not depend on their position in the matrix.
    """
    dim = len(vectors["embedding"][0])
    query_matrix = to_matrix(queries["embedding"], dim)
    vec_matrix = to_matrix(vectors["embedding"], dim)
    query_ids = np.asarray(queries["id"])
    vec_ids = np.asarray(vectors["id"])
    results = []
    tolerances = (
        1e-12
        * np.abs(query_matrix).sum(axis=1, keepdims=True)
        * np.abs(vec_matrix).max()
    )
    for chunk in chunk_slices(len(query_matrix), _CHUNK_ELEMENTS // len(vec_matrix)):
        not_self = query_ids[chunk, None] != vec_ids
        approx = np.where(not_self, query_matrix[chunk] @ vec_matrix.T, -np.inf)
        kth = max(len(vec_matrix) - k, 0)
        query_idx, vec_idx = np.nonzero(
            (approx >= np.partition(approx, kth, axis=1)[:, [kth]] - tolerances[chunk])
            & not_self
        )
        scores = pair_dots(query_matrix[chunk], vec_matrix, query_idx, vec_idx) + 0.0
        hits = np.vstack(
            [query_ids[chunk][query_idx], vec_ids[vec_idx], scores.view(np.int64)]
        )
        results.append(
            hits if len(query_idx) <= k * len(approx) else _top_hits(hits, k)[0]
        )
    return np.hstack(results)


def _top_hits(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate hits and return the top ``k`` per query with their 0-based ranks."""
    hits = hits.take(np.lexsort((hits[1], -hits[2].view(np.float64), hits[0])), axis=1)
    hits = hits.compress(
        np.append(True, (hits[:2, 1:] != hits[:2, :-1]).any(axis=0)), axis=1
    )
    ranks = spans(0, np.diff(run_bounds(hits[0])))
    return hits.compress(ranks < k, axis=1), ranks[ranks < k]
