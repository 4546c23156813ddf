"""Approximate nearest neighbour search for large query and product sets, and recall evaluation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.encoders import Encoder
from shelfscout.functions.vectors import fingerprint, display_distance
from shelfscout.operators.catalog import distinct_requests
from shelfscout.operators.cell_tree import (
    CELL_ROWS,
    DEFAULT_REACH,
    DEFAULT_TEXT_REACH,
    CellTree,
)
from shelfscout.operators.cells import Cells
from shelfscout.operators.neighbours import TOP_K, nearest
from shelfscout.operators.ordering import top_k_per_group
from shelfscout.operators.scoring import ScoringConfig
from shelfscout.operators.skew import lookup_join, salted_join
from shelfscout.operators.stored_vectors import StoredVectors
from shelfscout.workspace import materialize, resolve_output_dir

# Recall with small cells drops as the catalogue grows. Above this many products, districts are not subdivided.
_SMALL_CELLS_THRESHOLD = 10_000


def answer_requests_approximately(
    requests: DataFrame,
    documents: DataFrame,
    encoder: Encoder,
    k: int = TOP_K,
    reach: float = DEFAULT_TEXT_REACH,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` documents per request as (request_id, rank, product_id, distance, candidates).

    Each distinct query text probes the cells within ``reach``; see ``cell_tree``.
    """
    tree = _build_cell_tree(
        encoder.encode(documents, "product_text"), encoder.width, seed
    )
    requests = materialize(distinct_requests(requests))
    hits = tree.search(
        encoder.encode(requests.select("query").distinct(), "query"), k, reach
    )
    return salted_join(requests, hits, "query").select(
        "request_id", "rank", "product_id", "distance", "candidates"
    )


def find_similar_products(
    vectors: DataFrame,
    width: int,
    k: int = TOP_K,
    reach: float = DEFAULT_REACH,
    seed: int = 0,
) -> DataFrame:
    """Return ``k`` approximate neighbours per product, excluding itself: (product_id, rank, neighbour_id, distance).

    Among products with identical vectors, only the first ``k + 1`` are searched, since the rest can never rank
    in a top ``k``. The excess duplicates take their neighbours from those first products, at distance 0.
    """
    fingerprinted = vectors.withColumn("fingerprint", fingerprint("embedding", width))
    vectors = materialize(fingerprinted.where("fingerprint IS NOT NULL"))
    candidates = materialize(
        top_k_per_group(vectors, ["fingerprint"], ["product_id"], k + 1, rank="copy_no")
    )
    neighbours = _neighbours_excluding_self(
        candidates.select("product_id", "embedding"), width, k, reach, seed
    )
    return neighbours.unionByName(
        _neighbours_of_excess_duplicates(vectors, candidates, k)
    )


def recall_curve(
    queries: DataFrame,
    products: StoredVectors,
    cells: Cells,
    probe_counts: Sequence[int],
    k: int = TOP_K,
) -> DataFrame:
    """Compute recall against exact search and the fraction of pairs scored for each probe count.

    Each query's ranked cells are split into disjoint ranges (``ring``), one per step in ``probe_counts`` and one
    for the remainder. Each range is searched once, so one scan gives the results for all counts and for exact search.
    """
    ends = sorted({*probe_counts, max(len(cells), *probe_counts)})
    probe_ranges = [
        F.struct(
            F.lit(end).alias("ring"),
            F.slice("groups", start + 1, end - start).alias("groups"),
        )
        for start, end in zip([0, *ends], ends)
    ]
    sizes = F.lit(cells.sizes.tolist()).cast("array<bigint>")
    routed = (
        cells.route(queries, ends[-1])
        .select("query_id", "embedding", F.inline(F.array(*probe_ranges)))
        .withColumn(
            "scored",
            F.aggregate(
                "groups", F.lit(0).cast("bigint"), lambda acc, cell: acc + sizes[cell]
            ),
        )
    )
    hits = nearest(
        routed,
        cells.assign(products).withColumnRenamed("cell", "group"),
        ScoringConfig(cells.width),
        k,
    )

    is_probed = F.col("ring") <= F.col("probes")
    per_query = (
        hits.withColumn(
            "as_near_as_exact",
            F.rank().over(Window.partitionBy("query_id").orderBy("distance")) <= k,
        )
        .withColumn("probes", F.explode(F.lit(list(probe_counts))))
        .groupBy("query_id", "probes")
        .agg(
            F.least(F.count("*"), F.lit(k)).alias("exact_hits"),
            F.least(F.count_if(is_probed & F.col("as_near_as_exact")), F.lit(k)).alias(
                "found_hits"
            ),
            F.sum(F.when(is_probed & (F.col("rank") == 1), F.col("scored"))).alias(
                "scored"
            ),
        )
    )
    return per_query.groupBy("probes").agg(
        F.sum("exact_hits").alias("exact_hits"),
        F.sum("found_hits").alias("found_hits"),
        (F.sum("found_hits") / F.sum("exact_hits")).alias("recall"),
        F.try_divide(F.avg("scored"), F.lit(int(cells.sizes.sum()))).alias(
            "scored_share"
        ),
    )


def _build_cell_tree(
    vectors: DataFrame, width: int, seed: int, small_cells_threshold: float = math.inf
) -> CellTree:
    tree = CellTree(
        vectors.sparkSession, resolve_output_dir(vectors.sparkSession, None)
    )
    stored_vectors = StoredVectors.of(vectors, width)
    tree.build(
        stored_vectors,
        CELL_ROWS if len(stored_vectors) <= small_cells_threshold else None,
        seed=seed,
    )
    return tree


def _neighbours_excluding_self(
    vectors: DataFrame, width: int, k: int, reach: float, seed: int
) -> DataFrame:
    """Find ``k`` neighbours per product, requesting one extra hit to allow for the self-match."""
    tree = _build_cell_tree(vectors, width, seed, _SMALL_CELLS_THRESHOLD)
    hits = tree.search(
        vectors.withColumnRenamed("product_id", "source_id"), k + 1, reach
    )
    neighbours = top_k_per_group(
        hits.where("product_id != source_id"),
        ["source_id"],
        ["distance", "product_id"],
        k,
    )
    ranked = neighbours.select("source_id", "rank", "product_id", display_distance())
    return ranked.toDF("product_id", "rank", "neighbour_id", "distance")


def _neighbours_of_excess_duplicates(
    vectors: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Assign each excess duplicate the first ``k`` products with the same fingerprint as its neighbours.

    ``candidates`` has at most ``k + 1`` products per fingerprint, which bounds the size of ``collect_list``.
    """
    full_groups = lookup_join(
        candidates,
        candidates.where(F.col("copy_no") > k).select("fingerprint"),
        "fingerprint",
    )
    first_ids = full_groups.groupBy("fingerprint").agg(
        F.sort_array(F.collect_list("product_id")).alias("first_ids")
    )
    duplicates = lookup_join(vectors.drop("embedding"), first_ids, "fingerprint")
    excess = duplicates.where(F.col("product_id") > F.get("first_ids", k))
    neighbours = excess.select(
        "product_id",
        F.posexplode(F.slice("first_ids", 1, k)).alias("place", "neighbour_id"),
    )
    return neighbours.selectExpr(
        "product_id", "place + 1 AS rank", "neighbour_id", "0D AS distance"
    )
