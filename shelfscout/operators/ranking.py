"""Ranking metrics. ``grades`` has one row per judged (query_id, product_id) pair, with its mean ``score``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.bounded import broadcast_if_few_rows
from shelfscout.functions.grades import RELEVANT_GRADE
from shelfscout.functions.vectors import quantize_similarity
from shelfscout.operators.ordering import (
    number_sorted_rows,
    sort_into_slices,
    top_k_per_group,
)
from shelfscout.operators.skew import fetch_details
from shelfscout.workspace import materialize


def ranking_metrics_by_query(
    queries: DataFrame, hits: DataFrame, grades: DataFrame, k: int
) -> DataFrame:
    """Compute the judged hit count, precision, recall, reciprocal rank and NDCG at ``k`` for each row of ``queries``.

    Unjudged hits have grade 0. Recall and the ideal DCG use all judged products, whether retrieved or not.
    """
    grades = materialize(grades)
    hit_stats = (
        hits.join(grades, ["query_id", "product_id"])
        .groupBy(*queries.columns)
        .agg(
            F.count("*").cast("int").alias("judged_hits"),
            F.count_if(_is_relevant()).alias("relevant_hits"),
            F.max(F.when(_is_relevant(), 1 / F.col("rank"))).alias("reciprocal_rank"),
            _discounted_gain().alias("gain"),
        )
    )
    return (
        queries.join(hit_stats, queries.columns, "left")
        .join(_ideal_ranking_stats(grades, k), "query_id", "left")
        .fillna(0)
        .select(
            *queries.columns,
            "judged_hits",
            (F.col("relevant_hits") / k).alias(f"precision_at_{k}"),
            F.try_divide("relevant_hits", "relevant").alias(f"recall_at_{k}"),
            "reciprocal_rank",
            F.try_divide("gain", "ideal_gain").alias(f"ndcg_at_{k}"),
        )
    )


def ranking_metrics_by_method(
    queries: DataFrame, rankings: Mapping[str, DataFrame], grades: DataFrame, k: int
) -> DataFrame:
    """Average ``ranking_metrics_by_query`` for each search ``method``. Queries without hits count against it."""
    labelled_hits = [
        df.withColumn("method", F.lit(name)) for name, df in rankings.items()
    ]
    hits = reduce(
        DataFrame.union,
        (
            df.select(*queries.columns, "method", "rank", "product_id")
            for df in labelled_hits
        ),
    )
    query_methods = queries.withColumn("method", F.explode(F.lit(list(rankings))))
    means = [
        F.avg(name).alias(name)
        for name in (f"precision_at_{k}", "reciprocal_rank", f"ndcg_at_{k}")
    ]
    counts = [F.count("*").alias("queries"), F.sum("judged_hits").alias("judged_hits")]
    return (
        ranking_metrics_by_query(query_methods, hits, grades, k)
        .groupBy("method")
        .agg(*counts, *means)
    )


def unjudged_hits(
    hits: DataFrame, judgments: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the hits whose query-product pair has no judgment, joined to their documents."""
    join_keys = ["query_id", "product_id"]
    return fetch_details(
        hits.join(judgments.select(*join_keys).distinct(), join_keys, "left_anti"),
        documents,
        "product_id",
    )


def average_precision(graded_cosines: DataFrame) -> DataFrame:
    """Compute each query's average precision and R-precision over all its judged products, ranked by ``cosine``."""
    quantized_cosine = quantize_similarity("cosine").alias("level")
    is_relevant = _is_relevant().alias("is_relevant")
    pairs = graded_cosines.select(
        "query_id", "product_id", quantized_cosine, is_relevant
    )
    ranked = number_sorted_rows(
        sort_into_slices(pairs, "query_id", F.desc("level"), "product_id"),
        "place",
        ["query_id"],
    )
    relevant = number_sorted_rows(ranked.where("is_relevant"), "found", ["query_id"])
    precisions = relevant.groupBy("query_id").agg(
        F.count("*").alias("relevant"),
        F.avg(F.col("found") / F.col("place")).alias("average_precision"),
        F.avg((F.col("place") <= F.col("found_total")).cast("int")).alias(
            "r_precision"
        ),
    )
    product_counts = ranked.where("place = 1").select(
        "query_id", F.col("place_total").alias("products")
    )
    return product_counts.join(precisions, "query_id", "left").fillna(0, ["relevant"])


def largest_disagreements(
    graded_cosines: DataFrame, products: DataFrame, queries: DataFrame, count: int
) -> DataFrame:
    """Rank the ``count`` pairs whose cosine differs most from their grade, adding query text and product name."""
    gaps = graded_cosines.selectExpr(
        "query_id",
        "product_id",
        "cosine",
        "score AS grade",
        "abs(cosine - score) AS gap",
    )
    sort_keys = ["closeness", "query_id", "product_id"]
    largest_gaps = (
        gaps.withColumn("closeness", -quantize_similarity("gap"))
        .orderBy(*sort_keys)
        .limit(count)
    )
    sorted_pairs = F.sort_array(
        F.collect_list(F.struct(*sort_keys, "cosine", "grade", "gap"))
    )
    indexed_pairs = largest_gaps.agg(sorted_pairs.alias("pairs")).select(
        F.posexplode("pairs").alias("place", "pair")
    )
    ranked = materialize(indexed_pairs.selectExpr("place + 1 AS rank", "pair.*"))

    def lookup_min_value(df: DataFrame, key: str, column: str) -> DataFrame:
        matched = df.join(
            broadcast_if_few_rows(ranked.select(key), count), key, "left_semi"
        )
        return matched.groupBy(key).agg(F.min(column).alias(column))

    return (
        ranked.join(lookup_min_value(queries, "query_id", "query"), "query_id", "left")
        .join(
            lookup_min_value(products, "product_id", "product_name"),
            "product_id",
            "left",
        )
        .select(
            "rank",
            "query_id",
            "product_id",
            "query",
            "product_name",
            "cosine",
            "grade",
            "gap",
        )
    )


def _ideal_ranking_stats(grades: DataFrame, k: int) -> DataFrame:
    """Compute each query's ``relevant`` product count and its ideal DCG at ``k`` (``ideal_gain``)."""
    grade_counts = grades.groupBy("query_id", "score").agg(
        F.count("*").alias("products")
    )
    relevant_counts = grade_counts.groupBy("query_id").agg(
        F.sum(F.when(_is_relevant(), F.col("products"))).alias("relevant")
    )
    scores = F.explode(
        F.array_repeat("score", F.least("products", F.lit(k)).cast("int"))
    )
    ideal_ranking = top_k_per_group(
        grade_counts.select("query_id", scores.alias("score")),
        ["query_id"],
        [F.desc("score")],
        k,
    )
    return (
        ideal_ranking.groupBy("query_id")
        .agg(_discounted_gain().alias("ideal_gain"))
        .join(relevant_counts, "query_id", "left")
    )


def _is_relevant() -> Column:
    return F.col("score") >= RELEVANT_GRADE


def _discounted_gain() -> Column:
    return F.sum(F.col("score") / F.log2(F.col("rank") + 1))
