"""Catalogue search operators, all built on the exact nearest-neighbour join."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.encoders import Encoder, HashingEncoder
from shelfscout.encoders.hashing import read_asked_buckets
from shelfscout.functions.text import has_feature
from shelfscout.functions.vectors import DECIMALS, quantize_similarity
from shelfscout.matrices import to_matrix, unit_rows
from shelfscout.operators.catalog import request_counts
from shelfscout.operators.neighbours import TOP_K, nearest
from shelfscout.operators.ordering import top_k_per_group
from shelfscout.operators.scoring import ScoringConfig

# The rank constant for reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009).
RRF_RANK_CONSTANT = 60


@dataclass(frozen=True)
class ProductFilter:
    """Search filter criteria. A product matches if at least one of its rows meets all of them."""

    min_rating: float | None = None
    min_rating_count: float | None = None
    features: Mapping[str, str] = field(default_factory=dict)

    def condition(self) -> Column:
        minimums = {
            "average_rating": self.min_rating,
            "rating_count": self.min_rating_count,
        }
        predicates = [
            (F.col(name) >= minimum) & ~F.isnan(name)
            for name, minimum in minimums.items()
            if minimum is not None
        ]
        predicates += [
            has_feature("product_features", key, value)
            for key, value in self.features.items()
        ]
        return reduce(and_, predicates, F.lit(True))

    def apply(self, vectors: DataFrame, products: DataFrame) -> DataFrame:
        """Return the ``vectors`` of matching products. Filtering before the search avoids short result lists."""
        return vectors.join(
            products.where(self.condition()).select("product_id").distinct(),
            "product_id",
            "left_semi",
        )


def nearest_in_class(
    query_vectors: DataFrame,
    queries: DataFrame,
    product_vectors: DataFrame,
    products: DataFrame,
    width: int,
    k: int = TOP_K,
) -> DataFrame:
    """Return each query's nearest products within its requested classes, matched case-insensitively."""
    query_classes = (
        queries.select("query_id", F.lower("query_class").alias("class"))
        .dropna()
        .distinct()
    )
    product_classes = (
        products.select("product_id", F.lower("product_class").alias("group"))
        .dropna()
        .distinct()
    )
    hits_per_class = nearest(
        query_vectors.join(query_classes, "query_id").withColumn(
            "groups", F.array("class")
        ),
        product_vectors.join(product_classes, "product_id"),
        ScoringConfig(width),
        k,
    )
    candidates = hits_per_class.select("query_id", "product_id", "distance").distinct()
    return top_k_per_group(candidates, ["query_id"], ["distance", "product_id"], k)


def deduplicate_embeddings(vectors: DataFrame) -> DataFrame:
    """Return one row per distinct embedding, with its smallest product_id and its number of ``copies``."""
    return vectors.groupBy("embedding").agg(
        F.min("product_id").alias("product_id"), F.count("*").alias("copies")
    )


def lexical_hits(
    queries: DataFrame, documents: DataFrame, encoder: HashingEncoder, k: int = TOP_K
) -> DataFrame:
    """Return each query's top ``k`` documents by cosine similarity under the hashing encoder, if it is above 0."""
    hits = nearest(
        queries.withColumn("embedding", encoder.bucket_sums("query")),
        documents.withColumn("embedding", encoder.bucket_sums("product_text")),
        ScoringConfig(
            encoder.width,
            "dot",
            DECIMALS,
            cutoff=10.0**-DECIMALS,
            read=read_asked_buckets,
        ),
        k,
        source=("product_text", encoder.bucket_sums_function()),
    )
    return hits.withColumnRenamed("dot", "cosine")


def semantic_hits(
    queries: DataFrame, documents: DataFrame, encoder: Encoder, k: int = TOP_K
) -> DataFrame:
    """Encode the queries and documents, and return the nearest documents for each row of ``queries``."""
    products = encoder.encode(documents, "product_text")
    embed = encoder.task_function()
    source = ("product_text", embed) if embed else None
    return nearest(
        encoder.encode(queries, "query"),
        products,
        ScoringConfig(encoder.width),
        k,
        source=source,
    )


def fuse_rankings(
    rankings: Mapping[str, DataFrame], keys: list[str], k: int = TOP_K
) -> DataFrame:
    """Merge rankings by reciprocal rank fusion, adding ``fused``, ``rank`` and a ``<name>_rank`` per ranking."""
    all_hits = reduce(
        DataFrame.unionByName,
        (
            hits.select(*keys, "product_id", "rank", F.lit(name).alias("list"))
            for name, hits in rankings.items()
        ),
    )
    rrf_score = F.sum(1 / (RRF_RANK_CONSTANT + F.col("rank"))).alias("fused")
    merged = all_hits.groupBy(*keys, "product_id").agg(
        rrf_score, *map(_rank_in_list, rankings)
    )
    return top_k_per_group(
        merged, keys, [quantize_similarity("fused").desc(), "product_id"], k
    )


def diversified_hits(
    queries: DataFrame,
    products: DataFrame,
    width: int,
    k: int = TOP_K,
    num_candidates: int = 20,
    relevance_weight: float = 0.5,
) -> DataFrame:
    """Select ``k`` relevant but diverse hits from each query's top ``num_candidates``.

    Uses maximal marginal relevance (Carbonell and Goldstein, 1998). ``relevance_weight`` trades off cosine
    similarity to the query against the maximum similarity to an already selected hit.
    """

    def rerank_by_mmr(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("product_id")
        vectors = unit_rows(to_matrix(candidates["embedding"], width))
        cosines = np.asarray(candidates["cosine"])
        selected = [np.round(cosines, DECIMALS).argmax()]
        while len(selected) < min(k, len(candidates)):
            mmr_scores = relevance_weight * cosines - (1 - relevance_weight) * (
                vectors @ vectors[selected].T
            ).max(axis=1)
            mmr_scores[selected] = -np.inf
            selected.append(np.round(mmr_scores, DECIMALS).argmax())
        reranked = candidates.select(["query_id", "product_id", "cosine"]).take(
            selected
        )
        return reranked.add_column(
            1, "rank", [np.arange(1, len(selected) + 1, dtype=np.int32)]
        )

    hits = nearest(
        queries,
        products,
        ScoringConfig(width, "cosine", DECIMALS),
        num_candidates,
        carry=["embedding"],
    )
    return hits.groupBy("query_id").applyInArrow(
        rerank_by_mmr, "query_id bigint, rank int, product_id bigint, cosine double"
    )


def compute_rank_changes(
    queries: DataFrame,
    documents: DataFrame,
    changes: DataFrame,
    encoder: Encoder,
    k: int = TOP_K,
) -> DataFrame:
    """Compute how each query's ranking differs after applying ``changes`` (one per product) to ``documents``.

    Unchanged documents belong to both the old and the new catalogue and are searched once. Their hits are
    then merged separately with the hits for the old and the new versions of the changed documents.
    """
    keys = queries.columns
    changed_ids = changes.select("product_id", F.lit("old").alias("group"))
    before = documents.join(changed_ids, "product_id", "left").fillna("both", ["group"])
    after = changes.where("NOT withdrawn").select(
        "product_id", "product_text", F.lit("new").alias("group")
    )
    replicated_queries = queries.withColumn(
        "part", F.explode(F.lit(["old", "both", "new"]))
    ).withColumn("groups", F.array("part"))
    hits = semantic_hits(
        replicated_queries, before.select(*after.columns).unionByName(after), encoder, k
    )

    versions = F.when(F.col("part") == "both", F.lit(["old", "new"])).otherwise(
        F.array("part")
    )
    ranked = top_k_per_group(
        hits.withColumn("list", F.explode(versions)),
        [*keys, "list"],
        ["distance", "product_id"],
        k,
    )
    ranks = ranked.groupBy(*keys, "product_id").agg(
        _rank_in_list("old"), _rank_in_list("new")
    )
    movement = (
        F.when(F.isnull("old_rank"), "entered")
        .when(F.isnull("new_rank"), "left")
        .otherwise("moved")
    )
    return ranks.where("old_rank IS DISTINCT FROM new_rank").withColumn(
        "movement", movement
    )


def compute_exposure(
    requests: DataFrame, documents: DataFrame, encoder: Encoder, k: int = TOP_K
) -> DataFrame:
    """Count each document's impressions, its impressions at rank 1, and the distinct query texts that retrieve it."""
    counts = (
        semantic_hits(request_counts(requests), documents, encoder, k)
        .groupBy("product_id")
        .agg(
            F.sum("requests").alias("shown"),
            F.sum(F.when(F.col("rank") == 1, F.col("requests"))).alias("shown_first"),
            F.count("*").alias("query_texts"),
        )
    )
    return documents.select("product_id").join(counts, "product_id", "left").fillna(0)


def _rank_in_list(name: str) -> Column:
    return F.min(F.when(F.col("list") == name, F.col("rank"))).alias(f"{name}_rank")
