"""A persisted two-level approximate nearest neighbour index whose per-query cost grows slowly with the catalogue.

Distributed k-means groups N products into about sqrt(N) regions. Each region forms one shard (the ``district``
column), or several evenly sized shards if it is large. A task then clusters each shard into cells of a few products.
Only the regions are collected to the driver; the cells are stored as a table.

Probing is adaptive at both levels. A query's mean squared distance to a cluster's members is its squared distance to
the centroid plus the cluster's ``spread``. The smallest of these means is an upper bound on its squared distance to the
nearest product. The query probes every cluster whose members would beat that bound if their offsets from the centroid
had cosine ``reach`` with the direction of the query. A query inside a tight cluster therefore probes few others, while
a query between clusters probes all of them.

Neighbouring shards are searched together as a shard group; see ``wards``. A query routed to several shard groups
selects cells in each one independently, which can only increase the set of probed cells.

    <path>/<id>/       the regions and members of a build, with members partitioned by ``shelf`` (a range of
                       shards); or the changed members and recomputed cell statistics of an update
    <path>/states/     the commit log that records the current build and update
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.bounded import (
    broadcast_if_few_rows,
    get_hot_key_rows,
    create_local_dataframe,
    get_task_bytes,
)
from shelfscout.functions.vectors import is_searchable
from shelfscout.matrices import squared_row_norms, to_lists, to_matrix, to_vectors
from shelfscout.operators import clustering
from shelfscout.operators.blocks import Block
from shelfscout.operators.clustering import LAYOUT_TOLERANCE
from shelfscout.operators.neighbours import TOP_K
from shelfscout.operators.scoring import ScoringConfig
from shelfscout.operators.stored_vectors import StoredVectors
from shelfscout.operators.tiles import union_sides, split_sides
from shelfscout.operators.wards import (
    HITS_SCHEMA,
    ASSIGNMENT_SCHEMA,
    Clusters,
    ProbeConfig,
    ShardGroup,
    route_queries,
    group_shards,
)
from shelfscout.sources import files
from shelfscout.sources.ledger import CommitLog
from shelfscout.sources.segments import ROWS_PER_FILE
from shelfscout.workspace import materialize, materialize_with_total, generate_unique_id

CELL_ROWS = 8
DEFAULT_REACH = 0.3

# Short text queries are farther from all listings than listings are from each other, so they need wider probing.
DEFAULT_TEXT_REACH = 0.45

# Below this many candidates, the time saved is not worth the loss in recall.
MIN_CANDIDATES = 200

_MIN_SHELVES = 16

# Fewer probes than this do not justify replicating their shard group to another tile.
_MIN_TILE_PROBES = 2048

_MEMBER_COLUMNS = ["product_id", "embedding", "shelf", "cell", "distance"]
_CELL_COLUMNS = ["shelf", "cell", "centre", "spread", "size"]


class CellTree:
    """An index that is built once, updated incrementally and searched without refitting. Supports a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._states = CommitLog(spark, f"{path}/states")

    @property
    def source(self) -> int | None:
        """The source version recorded by the latest build or update, or None before the first build."""
        return self._states.newest()["source"] if self._states.last_number() else None

    def build(
        self,
        vectors: StoredVectors,
        cell_rows: int | None = CELL_ROWS,
        tolerance: float = LAYOUT_TOLERANCE,
        seed: int = 0,
        source: int = 0,
    ) -> None:
        """Build the index from scratch. At both levels, k-means stops at a relative improvement of at most ``tolerance``.

        If ``cell_rows`` is None, each shard is a single cell. Searches then compare more products at a far lower cost each.
        """
        regions = _fit_regions(vectors, seed, tolerance)
        shard_rows = min(
            4 * len(regions.sizes), get_task_bytes(self._spark) // (8 * vectors.width)
        )
        cell_rows = cell_rows or max(shard_rows, CELL_ROWS)
        shard_rows = max(shard_rows, cell_rows)
        shard_offsets = np.append(0, np.cumsum(-(-regions.sizes // shard_rows)))
        num_partitions = max(_MIN_SHELVES, len(vectors) // ROWS_PER_FILE)
        state = {
            "source": source,
            "build": self._new_folder(),
            "update": None,
            "width": vectors.width,
            "embedding_type": vectors.embedding_type,
            "cell_rows": cell_rows,
            "district_cells": -(-shard_rows // cell_rows),
            "shelf_districts": max(-(-int(shard_offsets[-1]) // num_partitions), 1),
        }

        def assign_shards(block: Block) -> pa.RecordBatch:
            region_ids = clustering.nearest_points(block["vectors"], regions.centres)
            shard_ids = (
                shard_offsets[region_ids]
                + hash_array(block["ids"]).view(np.int64)
                % np.diff(shard_offsets)[region_ids]
            )
            columns = [
                block["ids"],
                to_vectors(block["vectors"]),
                shard_ids // state["shelf_districts"],
                shard_ids,
            ]
            return pa.record_batch(
                columns, ["product_id", "embedding", "shelf", "district"]
            )

        schema = f"product_id bigint, embedding {vectors.embedding_type}, shelf bigint, district bigint"
        sharded = vectors.blocks.map(assign_shards, schema).repartition(
            num_partitions, "shelf"
        )
        members = sharded.groupBy("shelf", "district").applyInArrow(
            lambda shard: _split_into_cells(shard, state, seed, tolerance),
            _schema(state),
        )
        members.write.partitionBy("shelf").parquet(f"{state['build']}/members")
        self._save_regions(state, regions, shard_offsets)
        self._states.append(state)

    def continue_from(self, other: CellTree, source: int) -> None:
        """Shallow-clone the current state of ``other``. Sharing its files is safe because they are immutable."""
        self._states.append(other._states.newest() | {"source": source})

    def update(
        self, product_ids: DataFrame, vectors: DataFrame, source: int = 0
    ) -> None:
        """Delete ``product_ids``, then upsert the (product_id, embedding) rows of ``vectors`` into their nearest cells.

        The build's member files are not rewritten. Centroids stay fixed, so rebuild once most products are new.
        """
        version = self._states.last_number()
        state = self._states.newest()
        searchable = vectors.select("product_id", "embedding").where(
            is_searchable("embedding", state["width"])
        )
        searchable = materialize(searchable)
        probe_config = ProbeConfig(reach=0, fewest=1, probes=1)
        candidate_cells = self._visit_wards(
            searchable, state, probe_config, ShardGroup.place, ASSIGNMENT_SCHEMA
        )
        best_cells = candidate_cells.groupBy("asker.product_id").agg(
            F.expr("min(struct(mean, distance, cell)) AS home")
        )
        assigned = best_cells.join(searchable.hint("merge"), "product_id").selectExpr(
            "product_id",
            f"CAST(embedding AS {state['embedding_type']}) AS embedding",
            f"home.cell DIV {state['district_cells'] * state['shelf_districts']} AS shelf",
            "home.cell AS cell",
            "home.distance AS distance",
        )
        changes = (
            product_ids.select("product_id")
            .distinct()
            .join(assigned, "product_id", "full")
        )
        if state["update"]:
            previous_changes = self._read(state, "update", "members").select(
                *_MEMBER_COLUMNS
            )
            changes = changes.unionByName(
                previous_changes.join(changes, "product_id", "left_anti")
            )
        changes, num_changes = materialize_with_total(
            changes.hint("rebalance", "shelf"), F.lit(1)
        )
        new_state = state | {
            "source": source,
            "update": self._new_folder(),
            "changed": num_changes,
        }
        changes.write.partitionBy("shelf").parquet(f"{new_state['update']}/members")

        cell_stats = (
            self._members(new_state)
            .groupBy("cell")
            .agg(F.expr("avg(distance) spread"), F.expr("count(1) size"))
        )
        cells = (
            self._cells(state | {"update": None})
            .drop("spread", "size")
            .join(cell_stats, "cell")
        )
        cells.hint("rebalance", "shelf").write.partitionBy("shelf").parquet(
            f"{new_state['update']}/cells"
        )
        self._recount_regions(new_state, *self._load_regions(state))
        self._states.append(new_state, after=version)

    def members(self) -> DataFrame:
        """Return the current products: product_id, embedding, shelf, cell and squared distance to the cell's centroid."""
        return self._members(self._states.newest())

    def search(
        self,
        queries: DataFrame,
        k: int = TOP_K,
        reach: float = DEFAULT_REACH,
        probes: int | None = None,
        metric: str = "l2sq",
    ) -> DataFrame:
        """Return each query's columns, candidate count and top ``k`` hits in the cells within ``reach``, like ``nearest``.

        If ``probes`` is set, a query instead probes that many cells in each shard group it is routed to. Enough cells
        are always probed for ``k`` hits. Partitions that no query needs are pruned. Cells are selected by Euclidean
        distance, so any other ``metric`` is only suitable for unit-length vectors.
        """
        if probes is not None and probes < 1:
            raise ValueError(f"A query searches at least one cell, not {probes}.")
        state = self._states.newest()
        probe_config = ProbeConfig(
            reach, k if probes else max(k, MIN_CANDIDATES), probes
        )
        searchable = queries.where(is_searchable("embedding", state["width"]))
        scoring = ScoringConfig(state["width"], metric)
        search_fn = partial(ShardGroup.search, scoring=scoring, k=k)
        group_hits = self._visit_wards(
            searchable, state, probe_config, search_fn, HITS_SCHEMA, with_members=True
        )
        top_hits = group_hits.groupBy("asker").agg(
            F.sum("candidates").alias("candidates"),
            F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias(
                "hits"
            ),
        )
        return top_hits.selectExpr(
            "asker", "candidates", "posexplode(hits) AS (place, hit)"
        ).selectExpr(
            "asker.*",
            "candidates",
            "place + 1 AS rank",
            "hit.product_id",
            f"hit.value AS {scoring.column}",
            "hit.cell",
        )

    def _visit_wards(
        self,
        queries: DataFrame,
        state: dict,
        probe_config: ProbeConfig,
        func: Callable,
        schema: str,
        with_members: bool = False,
    ) -> DataFrame:
        """Apply ``func``, a ``ShardGroup`` method, to each probed shard group. Return ``asker`` plus the ``schema`` columns.

        A tile holds a shard group's cells, one split of its queries and, if ``with_members``, one split of its members.
        """
        regions, shard_offsets = self._load_regions(state)
        shards_per_region = np.diff(shard_offsets)
        element_bytes = 4 if state["embedding_type"] == "array<float>" else 8
        shard_sizes = np.repeat(
            regions.sizes // np.maximum(shards_per_region, 1), shards_per_region
        )
        group_rows = max(
            get_task_bytes(self._spark) // (2 * element_bytes * state["width"]), 1
        )
        shard_groups = group_shards(
            np.repeat(regions.centres, shards_per_region, axis=0),
            shard_sizes,
            group_rows,
        )
        routed = _route_queries(
            queries, state, regions, shard_offsets, shard_groups, probe_config
        )
        plan, num_tiles = self._plan_tiles(
            routed, shard_groups, shard_sizes, group_rows
        )
        partition_filter = F.col("shelf").isin(
            np.unique(plan["district"] // state["shelf_districts"]).tolist()
        )
        plan_df = F.broadcast(
            create_local_dataframe(
                self._spark, ", ".join(f"{name} int" for name in plan), plan
            )
        )

        def assign_tiles(
            df: DataFrame, shard_id: Column, payload_expr: str, **hash_keys: str
        ) -> DataFrame:
            df = df.withColumn("district", shard_id).join(plan_df, "district")
            for side in ("visit", "member"):
                hash_expr = (
                    f"pmod(xxhash64({hash_keys[side]}), {side}_parts)"
                    if side in hash_keys
                    else None
                )
                df = df.withColumn(
                    f"{side}_part",
                    F.expr(hash_expr or f"explode(sequence(0, {side}_parts - 1))"),
                )
            return df.selectExpr(
                "int(first_tile + visit_part * member_parts + member_part) AS tile",
                payload_expr,
            )

        cells = self._cells(state).where(partition_filter)
        first_shard = F.col("districts")[0]
        sides = {
            "cells": assign_tiles(
                cells, _district(state), "struct(cell, centre, spread, size) AS cells"
            ),
            "visits": assign_tiles(
                routed,
                first_shard,
                "struct(asker, embedding, districts) AS visits",
                visit="asker",
            ),
        }
        if with_members:
            members = self._members(state).where(partition_filter)
            payload_expr = "struct(product_id, embedding, cell) AS members"
            sides["members"] = assign_tiles(
                members, _district(state), payload_expr, member="product_id"
            )
        side_names = list(sides)

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile_cells, *other_tables = tables = split_sides(batches, side_names)
            if all(map(len, tables)):
                yield from func(
                    ShardGroup(
                        tile_cells,
                        state["width"],
                        state["district_cells"],
                        probe_config,
                    ),
                    *other_tables,
                )

        schema = f"{routed.select('asker').schema.toNullable().toDDL()}, {schema}"
        return (
            union_sides(sides)
            .repartitionById(max(num_tiles, 1), "tile")
            .groupBy("tile")
            .applyInArrow(process_tile, schema)
        )

    def _plan_tiles(
        self,
        routed: DataFrame,
        shard_groups: np.ndarray,
        shard_sizes: np.ndarray,
        group_rows: int,
    ) -> tuple[dict, int]:
        """Return the tile layout of each probed shard's group as a dict of columns, and the total number of tiles."""
        shard_probes = routed.selectExpr("posexplode(districts) AS (stop, district)")
        shard_stats = (
            shard_probes.groupBy("district")
            .agg(F.count("*"), F.expr("count_if(stop = 0)"))
            .toArrow()
        )
        shard_ids, probe_counts, first_probe_counts = map(
            np.asarray, shard_stats.columns
        )
        group_ids = shard_groups[shard_ids]
        num_cores = self._spark.sparkContext.defaultParallelism
        query_counts = np.bincount(group_ids, first_probe_counts)
        costs = np.bincount(group_ids, probe_counts * shard_sizes[shard_ids])
        splits_for_memory = query_counts / min(
            group_rows, get_hot_key_rows(self._spark)
        )
        splits_for_balance = np.minimum(
            2 * num_cores * costs / max(costs.sum(), 1), query_counts / _MIN_TILE_PROBES
        )
        query_splits = np.ceil(
            np.maximum(splits_for_memory, splits_for_balance)
        ).astype(int)
        member_splits = (
            np.ceil(np.bincount(group_ids, shard_sizes[shard_ids]) / group_rows)
            .astype(int)
            .clip(min=1)
        )
        tile_counts = query_splits * member_splits
        group_plan = {
            "visit_parts": query_splits,
            "member_parts": member_splits,
            "first_tile": np.cumsum(tile_counts) - tile_counts,
        }
        return {"district": shard_ids} | {
            name: values[group_ids] for name, values in group_plan.items()
        }, int(tile_counts.sum())

    def _recount_regions(
        self, state: dict, regions: Clusters, shard_offsets: np.ndarray
    ) -> None:
        shard_ids, sizes = (
            self._cells(state).groupBy(_district(state)).sum("size").toArrow().columns
        )
        sizes = np.bincount(
            np.searchsorted(shard_offsets, shard_ids, "right") - 1,
            sizes,
            len(regions.sizes),
        )
        self._save_regions(
            state, replace(regions, sizes=sizes.astype(np.int64)), shard_offsets
        )

    def _save_regions(
        self, state: dict, regions: Clusters, shard_offsets: np.ndarray
    ) -> None:
        np.savez(buffer := io.BytesIO(), firsts=shard_offsets, **vars(regions))
        files.write_bytes(self._spark, _regions_path(state), buffer.getvalue())

    def _load_regions(self, state: dict) -> tuple[Clusters, np.ndarray]:
        """Load the regions and their shard offsets: each region's first shard ID, followed by the total shard count."""
        arrays = np.load(
            io.BytesIO(files.read_bytes(self._spark, _regions_path(state)))
        )
        return (
            Clusters(arrays["centres"], arrays["spreads"], arrays["sizes"]),
            arrays["firsts"],
        )

    def _members(self, state: dict) -> DataFrame:
        base_members = self._read(state, "build", "members").select(*_MEMBER_COLUMNS)
        if not state["update"]:
            return base_members
        changes = self._read(state, "update", "members").select(*_MEMBER_COLUMNS)
        changed_ids = broadcast_if_few_rows(
            changes.select("product_id"), state["changed"]
        )
        return base_members.join(changed_ids, "product_id", "left_anti").unionByName(
            changes.where("cell IS NOT NULL")
        )

    def _cells(self, state: dict) -> DataFrame:
        stored = (
            self._read(state, "update", "cells")
            if state["update"]
            else self._read(state, "build", "members")
        )
        return stored.where("size > 0").select(*_CELL_COLUMNS)

    def _read(self, state: dict, folder_key: str, table: str) -> DataFrame:
        return self._spark.read.schema(_schema(state)).parquet(
            f"{state[folder_key]}/{table}"
        )

    def _new_folder(self) -> str:
        return files.qualify_path(self._spark, f"{self._path}/{generate_unique_id()}")


def _regions_path(state: dict) -> str:
    return f"{state['update'] or state['build']}/regions.npz"


def _district(state: dict) -> Column:
    return F.expr(f"cell DIV {state['district_cells']}")


def _schema(state: dict) -> str:
    """Return the storage schema. A build stores each cell's statistics on the row of its first member."""
    return (
        f"product_id bigint, embedding {state['embedding_type']}, cell bigint, distance double, "
        "centre array<double>, spread double, size bigint, shelf bigint"
    )


def _fit_regions(vectors: StoredVectors, seed: int, tolerance: float) -> Clusters:
    def compute_totals(points: np.ndarray) -> np.ndarray:
        return vectors.sum(
            partial(clustering.cluster_totals, points=points),
            (len(points), vectors.width + 2),
        )

    initial_centroids = vectors.lowest(
        math.isqrt(len(vectors)) + 1, partial(clustering.lots, seed=seed)
    )
    centroids, totals = clustering.refine_centroids(
        initial_centroids, compute_totals, tolerance
    )
    return Clusters(
        centroids,
        totals[:, 1] / np.maximum(totals[:, 0], 1),
        totals[:, 0].astype(np.int64),
    )


def _split_into_cells(
    shard: pa.Table, state: dict, seed: int, tolerance: float
) -> pa.Table:
    shard = shard.sort_by("product_id")
    vectors = to_matrix(shard["embedding"], state["width"])
    num_cells = min(-(-len(vectors) // state["cell_rows"]), state["district_cells"])
    centroids = clustering.k_means(vectors, num_cells, seed, tolerance)
    labels = clustering.nearest_points(vectors, centroids)
    order = np.argsort(labels, kind="stable")
    labels, distances = (
        labels[order],
        squared_row_norms(vectors - centroids[labels])[order],
    )
    sizes = np.bincount(labels)[labels]
    is_repeated_label = np.diff(labels, prepend=-1) == 0
    columns = {
        "cell": shard["district"][0].as_py() * state["district_cells"] + labels,
        "distance": distances,
        "centre": to_vectors(centroids).take(pa.array(labels, mask=is_repeated_label)),
        "spread": pa.array(
            np.bincount(labels, distances)[labels] / sizes, mask=is_repeated_label
        ),
        "size": pa.array(sizes, mask=is_repeated_label),
    }
    return pa.table(
        columns
        | {
            name: shard[name].take(order)
            for name in ("product_id", "embedding", "shelf")
        }
    )


def _route_queries(
    queries: DataFrame,
    state: dict,
    regions: Clusters,
    shard_offsets: np.ndarray,
    shard_groups: np.ndarray,
    config: ProbeConfig,
) -> DataFrame:
    """Return (asker, embedding, districts) per query and probed shard group. Each query is materialized only once."""
    non_empty = np.flatnonzero(regions.sizes)
    regions = Clusters(
        regions.centres[non_empty], regions.spreads[non_empty], regions.sizes[non_empty]
    )
    region_shards = to_lists(
        np.arange(shard_offsets[-1], dtype=np.int32), np.diff(shard_offsets)
    ).take(non_empty)
    # Cells average at most cell_rows products, so twice that many candidates per probe guarantees enough cells.
    region_config = ProbeConfig(
        max(config.reach, DEFAULT_REACH),
        max(config.fewest, 2 * (config.probes or 0) * state["cell_rows"]),
    )

    @F.arrow_udf("array<array<int>>")
    def find_shards(embeddings: pa.Array) -> pa.Array:
        return route_queries(
            to_matrix(embeddings, state["width"]),
            regions,
            region_shards,
            shard_groups,
            region_config,
        )

    keys = queries.drop("embedding")
    query_key = F.struct(*keys.columns).cast(keys.schema.toNullable()).alias("asker")
    probed_shards = find_shards.asNondeterministic()("embedding").alias("visited")
    routed = materialize(
        queries.where(F.lit(len(non_empty) > 0)).select(
            query_key, "embedding", probed_shards
        )
    )
    return routed.select("asker", "embedding", F.explode("visited").alias("districts"))
