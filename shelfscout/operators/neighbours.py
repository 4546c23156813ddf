"""Exact vector search, implemented as a join between a queries table and a products table.

``queries`` has an ``embedding`` column, and its other columns form the query key. ``products`` has ``product_id``
and ``embedding``. If products also have a ``group`` and queries a list of ``groups``, each query searches only
those groups; this is how classes, cells and buckets prune candidates. Null, wrong-width, non-finite and zero
vectors are ignored on both sides. If queries have an ``as_of`` timestamp, a product matches only within
[``valid_from``, ``valid_to``), where null means unbounded. If queries have a ``ceiling``, a product matches
only if its cost does not exceed it; null means no limit.

Pairs are scored inside tasks and never materialized as rows: a task emits at most ``k`` hits per query.
Queries that fit the broadcast budget are broadcast and the products are scanned in place, or repartitioned
first if there are very many queries. Otherwise both sides are shuffled into bounded-size tiles (a block of
queries paired with a block of products), and a large group spans many tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from shelfscout.bounded import (
    broadcast_if_small,
    get_shuffle_partitions,
    store_and_weigh,
    get_task_bytes,
)
from shelfscout.operators.ordering import top_k_per_group, with_row_number
from shelfscout.operators.scoring import ScoringConfig, search_batches, search_by_metric
from shelfscout.operators.skew import salted_join
from shelfscout.operators.tiles import union_sides, split_sides
from shelfscout.workspace import materialize

# Default number of hits per query.
TOP_K = 5

_MAX_FILTER_RANGES = 8
_ROW_BYTES = 64

# Scoring a product against this many queries costs far more than shuffling it.
_MIN_QUERIES_FOR_SHUFFLE = 20_000

TaskSearch = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# A product column name and the function that computes embeddings from that column.
Source = tuple[str, Callable[[pa.Array], pa.Array]]


def nearest(
    queries: DataFrame,
    products: DataFrame,
    scoring: ScoringConfig,
    k: int = TOP_K,
    *,
    carry: Sequence[str] = (),
    groups_per_district: int = 1,
    source: Source | None = None,
) -> DataFrame:
    """Return the top ``k`` products per query, with the query key, rank, product_id and the scoring column.

    Ties go to the smaller product_id. ``carry`` lists small product columns to pass through. When groups are
    numeric and adjacent ones tend to be searched together, ``groups_per_district`` of them share a shard, which
    reduces query replication in the shuffle. If embeddings are not stored, ``source`` lets the task that scans
    the products compute them inline, avoiding a second Python worker.
    """
    candidates = _run_distributed_search(
        queries, products, scoring, k, carry, groups_per_district, source=source
    )
    keys = _key_columns(queries)
    top_hits = top_k_per_group(candidates, keys, ["cost", "product_id"], k)
    return top_hits.select(*keys, "rank", "product_id", scoring.column, *carry)


def nearest_by_metrics(
    queries: DataFrame,
    products: DataFrame,
    width: int,
    metrics: Sequence[str],
    k: int = TOP_K,
) -> DataFrame:
    """Like ``nearest``, but for several metrics in one product scan, with ``metric`` and ``value`` columns."""
    scoring_configs = [
        ScoringConfig(width, metric) for metric in dict.fromkeys(metrics)
    ]
    metric_queries = queries.withColumn(
        "metric", F.explode(F.lit([scoring.metric for scoring in scoring_configs]))
    )
    search = partial(search_by_metric, scorings=scoring_configs, k=k)
    keys = _key_columns(metric_queries)
    candidates = _run_distributed_search(
        metric_queries, products, scoring_configs[0], k, search=search
    )
    top_hits = top_k_per_group(candidates, keys, ["cost", "product_id"], k)
    return top_hits.select(
        *keys, "rank", "product_id", F.col(scoring_configs[0].column).alias("value")
    )


def within_radius(
    queries: DataFrame, products: DataFrame, scoring: ScoringConfig, radius: float
) -> DataFrame:
    """Return all products that score no worse than ``radius``, ranked per query with no top-k limit."""
    hits = _run_distributed_search(
        queries, products, replace(scoring, cutoff=radius), k=None
    )
    return with_row_number(
        hits, ["cost", "product_id"], "rank", _key_columns(queries)
    ).drop("cost")


def _run_distributed_search(
    queries: DataFrame,
    products: DataFrame,
    scoring: ScoringConfig,
    k: int | None,
    carry: Sequence[str] = (),
    groups_per_district: int = 1,
    search: TaskSearch | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Run a broadcast or tiled search, depending on the size of ``queries``.

    A custom ``search`` overrides the default and disables deduplication, as it may treat equal vectors differently.
    """
    if k is not None and k < 1:
        raise ValueError(f"A search returns at least one hit per query, not {k}.")
    filter_columns = ["group"] * ("groups" in queries.columns) + [
        "valid_from",
        "valid_to",
    ] * ("as_of" in queries.columns)
    columns = list(dict.fromkeys(["product_id", "embedding", *filter_columns, *carry]))
    scan_input = (
        products.withColumn("embedding", F.col(source[0])) if source else products
    ).select(*columns)
    products = products.select(*columns)
    skip_dedup = (
        bool(filter_columns or search) or k is None or "ceiling" in queries.columns
    )
    search = search or partial(search_batches, scoring=scoring, k=k, carry=carry)

    def build_output_schema(query_df: DataFrame) -> StructType:
        fields = [query_df.schema[name] for name in _key_columns(query_df)]
        fields += [products.schema[name] for name in ("product_id", *carry)]
        return StructType(fields).add(scoring.column, "double").add("cost", "double")

    def run_tiled_search(query_df: DataFrame, product_df: DataFrame) -> DataFrame:
        sharded_sides = _key_by_shard(query_df, product_df, groups_per_district)
        split_counts = _large_shard_split_counts(
            *sharded_sides, query_bytes, vector_bytes
        )
        return _tiled_search(
            *sharded_sides, split_counts, search, build_output_schema(query_df)
        )

    # A task holds every vector as doubles, plus the running top-k hits for each query.
    vector_bytes = 8 * scoring.width + _ROW_BYTES
    query_bytes = vector_bytes + (k or 0) * (
        vector_bytes if "embedding" in carry else _ROW_BYTES
    )
    queries, can_broadcast = store_and_weigh(queries, query_bytes)
    if can_broadcast:
        task_search = (
            partial(_embed_and_search, embed=source[1], search=search)
            if source
            else search
        )
        return _broadcast_search(
            queries.toArrow().combine_chunks(),
            scan_input,
            task_search,
            build_output_schema(queries),
        )
    return (
        run_tiled_search(queries, products)
        if skip_dedup
        else _search_deduplicated(queries, products, k, run_tiled_search)
    )


def _embed_and_search(
    queries: pa.Table,
    products: Iterable[pa.RecordBatch],
    embed: Callable,
    search: TaskSearch,
) -> Iterator[pa.RecordBatch]:
    embedded = (
        batch.drop_columns("embedding").append_column(
            "embedding", embed(batch["embedding"])
        )
        for batch in products
    )
    return search(queries, embedded)


def _search_deduplicated(
    queries: DataFrame,
    products: DataFrame,
    k: int,
    search: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate vectors before an all-pairs search, which would otherwise shuffle each duplicate to many tiles.

    Each distinct query vector is searched once. Among products with equal vectors, only the ``k`` smallest ids
    can be hits.
    """
    vector_key = F.struct(
        F.xxhash64("embedding").alias("low"),
        F.xxhash64(F.lit(1), "embedding").alias("high"),
    )
    keyed_queries = queries.withColumn("vector_key", vector_key)
    distinct_queries = keyed_queries.groupBy("vector_key").agg(
        F.any_value("embedding").alias("embedding")
    )
    candidates = top_k_per_group(
        products, ["embedding"], ["product_id"], k, "copy_no"
    ).drop("copy_no")
    hits = top_k_per_group(
        search(materialize(distinct_queries), materialize(candidates)),
        ["vector_key"],
        ["cost", "product_id"],
        k,
    )
    return salted_join(
        keyed_queries.drop("embedding"), hits.drop("rank"), "vector_key"
    ).drop("vector_key")


def _covering_group_ranges(groups: np.ndarray) -> Column:
    """Build a filter covering the sorted ``groups`` with a few ranges, split at the widest gaps.

    Range predicates enable data skipping on sorted files.
    """
    split_points = np.sort(np.argsort(np.diff(groups))[1 - _MAX_FILTER_RANGES :]) + 1
    return F.expr(
        " OR ".join(
            f"(`group` >= {chunk[0]} AND `group` <= {chunk[-1]})"
            for chunk in np.split(groups, split_points)
        )
    )


def _broadcast_search(
    queries: pa.Table, products: DataFrame, search: TaskSearch, schema: StructType
) -> DataFrame:
    if len(queries) == 0:
        return products.sparkSession.createDataFrame([], schema)
    if "groups" in queries.column_names:
        query_groups = pc.unique(pc.list_flatten(queries["groups"])).drop_null()
        if pa.types.is_integer(query_groups.type) and len(query_groups):
            products = products.where(_covering_group_ranges(np.sort(query_groups)))
    elif len(queries) >= _MIN_QUERIES_FOR_SHUFFLE:
        products = _partition_for_search(products)
    broadcast_queries = products.sparkSession.sparkContext.broadcast(queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search(broadcast_queries.value, batches)

    return products.mapInArrow(search_partition, schema)


def _partition_for_search(products: DataFrame) -> DataFrame:
    """Use a few large partitions: each task emits hits for all queries and prunes better as it scans more products.

    Shuffle only if the existing partitions would leave half the cores idle, since a streaming search repeats
    this in every micro-batch.
    """
    parallelism = max(products.sparkSession.sparkContext.defaultParallelism, 2)
    if 2 * products.rdd.getNumPartitions() <= parallelism:
        return products.repartition(parallelism, "product_id")
    return products.coalesce(2 * parallelism)


def _tiled_search(
    queries: DataFrame,
    products: DataFrame,
    split_counts: DataFrame,
    search: TaskSearch,
    schema: StructType,
) -> DataFrame:
    """Run ``search`` on each tile, which pairs one split of a shard's queries with one split of its products."""

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_splits, num_other_splits = (
            F.coalesce(f"{name}_parts", F.lit(1)) for name in (side, other_side)
        )
        return df.join(split_counts, "district", "left").select(
            "district",
            F.pmod("row_hash", num_splits).alias(f"{side}_part"),
            F.explode(F.sequence(F.lit(0), num_other_splits - 1)).alias(
                f"{other_side}_part"
            ),
            "item_parts",
            side,
        )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_queries, tile_products = split_sides(batches, ["asker", "item"])
        if len(tile_queries) and len(tile_products):
            yield from search(tile_queries, tile_products.to_batches())

    combined = union_sides(
        {
            "asker": assign_tiles(queries, "asker", "item"),
            "item": assign_tiles(products, "item", "asker"),
        }
    )
    tiles = _repartition_round_robin(combined).groupBy(
        "district", "asker_part", "item_part", "task"
    )
    return tiles.applyInArrow(search_tile, schema.toNullable())


def _repartition_round_robin(tiles: DataFrame) -> DataFrame:
    """Assign tiles to partitions round-robin. They are few and expensive, so hashing would double some tasks' load."""
    num_partitions = get_shuffle_partitions(tiles.sparkSession)
    is_integer_key = isinstance(tiles.schema["district"].dataType, IntegralType)
    shard_offset = F.pmod(
        "district" if is_integer_key else F.hash("district"), F.lit(num_partitions)
    )
    partition_id = F.pmod(
        shard_offset + F.expr("asker_part * coalesce(item_parts, 1) + item_part"),
        F.lit(num_partitions),
    )
    return (
        tiles.withColumn("task", partition_id.cast("int"))
        .drop("item_parts")
        .repartitionById(num_partitions, "task")
    )


def _key_by_shard(
    queries: DataFrame, products: DataFrame, groups_per_district: int
) -> tuple[DataFrame, DataFrame]:
    """Return both sides as (district, row_hash, row struct), where ``district`` is the shard key.

    Each query gets one row per shard it searches.
    """

    def get_shard_key(group: Column) -> Column:
        return (
            group if groups_per_district == 1 else F.floor(group / groups_per_district)
        )

    if "groups" in queries.columns:
        query_df = queries.withColumn(
            "district",
            F.explode(F.array_distinct(F.transform("groups", get_shard_key))),
        )
        query_df = query_df.withColumn(
            "groups",
            F.filter("groups", lambda group: get_shard_key(group) == F.col("district")),
        )
        product_df = products.withColumn("district", get_shard_key(F.col("group")))
    else:
        query_df, product_df = (
            side.withColumn("district", F.lit(0)) for side in (queries, products)
        )
    query_hash = F.xxhash64(*_key_columns(queries))
    product_hash = F.xxhash64("product_id")
    return (
        query_df.select(
            "district",
            query_hash.alias("row_hash"),
            F.struct(*queries.columns).alias("asker"),
        ),
        product_df.select(
            "district",
            product_hash.alias("row_hash"),
            F.struct(*products.columns).alias("item"),
        ),
    )


def _large_shard_split_counts(
    queries: DataFrame, products: DataFrame, query_bytes: int, product_bytes: int
) -> DataFrame:
    """Return the number of query and product splits for each shard that does not fit in one tile."""
    max_queries, max_products = (
        max(get_task_bytes(queries.sparkSession) // size, 1)
        for size in (query_bytes, product_bytes)
    )
    combined = queries.selectExpr("district", "true AS asks").unionByName(
        products.selectExpr("district", "false AS asks")
    )
    split_counts = combined.groupBy("district").agg(
        F.greatest(F.ceil(F.count_if("asks") / max_queries), F.lit(1)).alias(
            "asker_parts"
        ),
        F.greatest(F.ceil(F.count_if(~F.col("asks")) / max_products), F.lit(1)).alias(
            "item_parts"
        ),
    )
    return broadcast_if_small(split_counts.where("asker_parts > 1 OR item_parts > 1"))


def _key_columns(queries: DataFrame) -> list[str]:
    return [name for name in queries.columns if name not in ("embedding", "groups")]
