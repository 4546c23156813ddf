"""Exact self-join of a corpus on the Jaccard similarity of word shingles.

Candidate documents are partitioned into shards of bounded size, each with its own inverted index. They are then
routed to the shards that hold one of their shortest posting lists for a T-occurrence search (``divide_skip``).

Each text is represented by its set of distinct shingles. A text shorter than the shingle size has one shingle of all
its words. A null text, or one without words, has an empty set and matches nothing. Rows with a null doc_id are
dropped, and duplicate doc_ids keep the minimum text. Other columns are ignored. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.components import connected_components, replace_by_root
from shelfscout.llm.divide_skip import Document, InvertedIndex
from shelfscout.llm.inverted_lists import Similarity, lists_by_document
from shelfscout.llm.parcels import bucket_count
from shelfscout.matrices import rows_by_value
from shelfscout.operators.skew import lookup_join, salted_join
from shelfscout.operators.unique import deduplicate_by_key
from shelfscout.workspace import (
    SHUFFLE_CLEANUP_CONF,
    materialize,
    materialize_with_total,
    session_settings,
)

SHARD_POSTINGS = 200_000

# A document's approximate memory cost in a task, measured in postings.
_LOAD_EXPR = "10 + size(lists)"
_LINKS = {
    "doc_id": "bigint",
    "other_id": "bigint",
    "overlap": "bigint",
    "union_size": "bigint",
}


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """Return each document's doc_id, n_shingles and component_id (the smallest doc_id in its connected component).

    Pairs that are already connected are skipped. A first pass over documents with the same anchor connects most
    near-duplicates and gives them a common label. A second pass covers all remaining pairs, so the shards of one
    very large component are never compared with each other.
    """
    doc_lists, num_shards = _materialize_lists(docs, similarity, shard_postings)
    labelled = _label_near_duplicates(
        doc_lists.where("size(lists) > 0"), similarity, num_shards, shard_postings
    )
    edges = _search_across_groups(
        labelled, similarity, num_shards, shard_postings, every_link=False
    )
    roots = connected_components(
        edges.selectExpr("doc_id AS node", "other_id AS other")
    )
    members = replace_by_root(labelled.select("doc_id", "label"), "label", roots)
    return doc_lists.join(members, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Drop rows that match a document with a smaller doc_id, directly or transitively. The columns are unchanged."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(rows, duplicate_ids, "doc_id", "left_anti").select("row.*")


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """Return each similar pair once: doc_id, other_id, and the intersection and union sizes of their shingle sets.

    Documents with identical sets are represented by their smallest doc_id. The others are paired only with that
    representative, so each exact duplicate adds one row. All matches between distinct sets are included.
    """
    doc_lists, num_shards = _materialize_lists(docs, similarity, shard_postings)
    candidates = doc_lists.where("size(lists) > 0")
    fully_shared = candidates.where(
        "aggregate(weights, 0L, (total, weight) -> total + weight) = n_shingles"
    )
    set_hashes = materialize(
        fully_shared.selectExpr("doc_id", "n_shingles", "md5(string(lists)) AS set")
    )
    representatives = set_hashes.groupBy("set").agg(F.min("doc_id").alias("other_id"))
    duplicates = materialize(
        salted_join(set_hashes, representatives, "set").where("doc_id != other_id")
    )
    deduplicated = materialize(candidates.join(duplicates, "doc_id", "left_anti"))
    self_labelled = deduplicated.selectExpr(
        "*", "doc_id AS label", "doc_id AS circle", "anchor AS party"
    )
    edges = _search_across_groups(
        self_labelled, similarity, num_shards, shard_postings, every_link=True
    )
    return edges.union(
        duplicates.select("doc_id", "other_id", "n_shingles", "n_shingles")
    )


def _materialize_lists(
    docs: DataFrame, similarity: Similarity, shard_postings: int
) -> tuple[DataFrame, int]:
    """Materialize ``lists_by_document`` and return it with the required number of shards."""
    spark = docs.sparkSession
    docs = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id"
    )
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        load = F.expr(f"if(size(lists) > 0, {_LOAD_EXPR}, 0)")
        doc_lists, total_postings = materialize_with_total(
            lists_by_document(docs, similarity), load
        )
    return doc_lists, bucket_count(spark, total_postings, shard_postings)


def _assign_partitions(
    doc_lists: DataFrame, key: str, shard_postings: int
) -> DataFrame:
    """Hash each document to a ``part`` among its key's ``parts``. Split keys get their minimum doc_id as ``leader``."""
    num_parts = F.expr(f"int(ceil(sum({_LOAD_EXPR}) / {shard_postings / 4})) AS parts")
    skewed_keys = (
        doc_lists.groupBy(key)
        .agg(num_parts, F.min("doc_id").alias("leader"))
        .where("parts > 1")
    )
    with_parts = lookup_join(doc_lists, skewed_keys, key, "left").fillna(1, ["parts"])
    return with_parts.withColumn("part", F.pmod(F.hash("doc_id"), "parts"))


def _label_near_duplicates(
    docs: DataFrame, similarity: Similarity, num_shards: int, shard_postings: int
) -> DataFrame:
    """Label near-duplicates within each anchor, replicating its leader to all its partitions. Adds three columns.

    ``label`` is the smallest connected doc_id found. Documents with the same ``circle`` need no further comparison,
    because they shared a partition or have the same label. ``party`` is the co-location key: it groups an anchor's
    documents, except that those connected to the leader form a separate group.
    """
    columns = [*docs.columns, "leader"]

    def label_shard(shard: pa.Table) -> pa.Table:
        labels = np.empty(len(shard), np.int64)
        shard = shard.combine_chunks()
        for _, rows in rows_by_value(
            np.unique(shard["anchor"], return_inverse=True)[1]
        ):
            documents = list(_iter_documents(shard.take(rows)))
            index = InvertedIndex(documents, similarity)
            for query in index.documents:
                for match, _ in index.search(query):
                    index.groups.join(query.label, match.label)
            labels[rows] = [index.groups.root(document.label) for document in documents]
        return (
            shard.select(columns)
            .append_column("label", [labels])
            .filter(shard["is_home"])
        )

    target_parts = F.expr(
        "explode(if(doc_id = leader, sequence(0, parts - 1), array(part))) AS stay"
    )
    sharded = (
        _assign_partitions(docs, "anchor", shard_postings)
        .select("*", target_parts)
        .selectExpr(
            *columns,
            "doc_id AS label",
            "stay = part AS is_home",
            f"pmod(xxhash64(anchor, stay), {num_shards}) AS shard",
        )
    )
    schema = sharded.select(*columns, "label").schema.toNullable()
    labelled = materialize(
        sharded.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(label_shard, schema)
    )
    return labelled.selectExpr(
        "* EXCEPT (leader)",
        "if(leader IS NULL, anchor, label) AS circle",
        "if(label = leader, label, anchor) AS party",
    )


def _search_across_groups(
    labelled: DataFrame,
    similarity: Similarity,
    num_shards: int,
    shard_postings: int,
    every_link: bool,
) -> DataFrame:
    """Return edges between labels across ``circle`` groups: all of them, or enough to form the same components."""

    def search_tile(tile: pa.Table) -> pa.Table:
        index = InvertedIndex(_iter_documents(tile.filter(tile["is_home"])), similarity)
        edges = []
        for query in _iter_documents(tile.filter(pc.invert(tile["is_home"]))):
            for match, overlap in index.search(query):
                edges.append(
                    (
                        query.label,
                        match.label,
                        overlap,
                        query.n_shingles + match.n_shingles - overlap,
                    )
                )
                if not every_link:
                    index.groups.join(query.label, match.label)
        return pa.table(
            dict(zip(_LINKS, np.array(edges, np.int64).reshape(-1, len(_LINKS)).T))
        )

    shard = F.pmod(F.xxhash64("party", "part"), F.lit(num_shards))
    sharded = _assign_partitions(labelled, "party", shard_postings).withColumn(
        "shard", shard
    )
    routes = _route_to_shards(sharded, shard_postings)
    sharded = sharded.select(*Document._fields, "party", "shard")
    probe_side = sharded.join(routes, ["party", "shard"]).withColumn(
        "is_home", F.lit(False)
    )
    tiles = routes.selectExpr("host AS shard", "host", "sitting").distinct()
    build_side = sharded.join(tiles, "shard").withColumn("is_home", F.lit(True))
    tiled = (
        probe_side.unionByName(build_side)
        .repartition(num_shards, "host", "sitting")
        .groupBy("host", "sitting")
    )
    return tiled.applyInArrow(search_tile, ", ".join(map(" ".join, _LINKS.items())))


def _route_to_shards(sharded: DataFrame, shard_postings: int) -> DataFrame:
    """Map each (party, shard) to the ``host`` shards it must probe. Overloaded shards are salted by ``sitting``."""

    def collect_prefix_lists(length_col: str) -> Column:
        return F.array_distinct(
            F.flatten(F.collect_list(F.slice("lists", 1, F.col(length_col))))
        )

    groups = materialize(
        sharded.groupBy("party", "shard").agg(
            collect_prefix_lists("n_probed").alias("probed"),
            collect_prefix_lists("n_indexed").alias("indexed"),
            F.sum(F.expr(_LOAD_EXPR)).alias("load"),
            F.min("circle").alias("lowest"),
            F.max("circle").alias("highest"),
        )
    )
    shards_by_list = (
        groups.selectExpr(
            "explode(indexed) AS list", "shard AS host", "lowest", "highest"
        )
        .groupBy("list", "host")
        .agg(
            F.min("lowest").alias("lowest_there"),
            F.max("highest").alias("highest_there"),
        )
    )
    probes = groups.withColumn("list", F.explode("probed")).drop("probed", "indexed")
    matches = salted_join(probes, shards_by_list, "list").where(
        "lowest != highest_there OR highest != lowest_there"
    )
    routes = materialize(matches.select("party", "shard", "load", "host").distinct())
    skewed = (
        routes.groupBy("host")
        .agg(F.ceil(F.sum("load") / shard_postings).alias("sittings"))
        .where("sittings > 1")
    )
    return lookup_join(routes, skewed, "host", "left").selectExpr(
        "party",
        "shard",
        "host",
        "pmod(xxhash64(party, shard), coalesce(sittings, 1)) AS sitting",
    )


def _iter_documents(table: pa.Table) -> Iterator[Document]:
    sizes, doc_ids, labels, lists, weights = (
        table[name].to_numpy().tolist() for name in Document._fields
    )
    return map(
        Document,
        sizes,
        doc_ids,
        labels,
        map(np.ndarray.tolist, lists),
        map(np.ndarray.tolist, weights),
    )
