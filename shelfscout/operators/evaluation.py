"""Evaluate similarity against human relevance grades. Unless noted, ``pairs`` has ``cosine`` and ``score`` columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.bounded import broadcast_if_few_rows
from shelfscout.encoders import Encoder
from shelfscout.functions.grades import GRADE_SCORES, grade_name, query_split
from shelfscout.functions.moments import Moments
from shelfscout.functions.text import category_levels
from shelfscout.functions.vectors import quantize_similarity
from shelfscout.operators.ordering import running_total, with_row_number
from shelfscout.operators.pairs import JudgedPairs, scored_judgments, with_text_cosines
from shelfscout.sources.index import BASE, TUNED
from shelfscout.workspace import materialize

COSINE_MOMENTS = Moments("cosine")
TUNED_COSINE_MOMENTS = Moments("tuned_cosine")

# Quantized cosine values per range partition: few enough to fit in a task, with only 4,000 partitions in total.
_LEVELS_PER_SLICE = 500_000


def agreement_metrics(moments: Moments = COSINE_MOMENTS) -> list[Column]:
    """Return the metric columns derived from aggregated moments: pairs, cos_sim, corr_coef and loss."""
    return [
        moments.count().alias("pairs"),
        moments.mean_x().alias("cos_sim"),
        moments.correlation().alias("corr_coef"),
        moments.mean_squared_difference().alias("loss"),
    ]


def agreement_by_variant(
    pairs: DataFrame, variants: Mapping[str, Moments]
) -> DataFrame:
    """Compute the metrics over all pairs, with one row per cosine variant."""
    aggregates = [
        aggregate for moments in variants.values() for aggregate in moments.of_rows()
    ]
    return pairs.agg(*aggregates).select(_unpivot_variants(variants))


def agreement_by_split_and_variant(pairs: DataFrame) -> DataFrame:
    """Compute the metrics for ``cosine`` (base) and ``tuned_cosine`` (tuned) on the training and held-out splits."""
    per_query = pairs.groupBy("query_id").agg(
        *COSINE_MOMENTS.of_rows(), *TUNED_COSINE_MOMENTS.of_rows()
    )
    per_split = per_query.groupBy(query_split().alias("split")).agg(
        *COSINE_MOMENTS.merged(), *TUNED_COSINE_MOMENTS.merged()
    )
    return per_split.select(
        "split", _unpivot_variants({BASE: COSINE_MOMENTS, TUNED: TUNED_COSINE_MOMENTS})
    )


def agreement_by_query(pairs: DataFrame) -> DataFrame:
    """Compute the metrics and mean score for each query."""
    moments = pairs.groupBy("query_id").agg(*COSINE_MOMENTS.of_rows())
    return moments.select(
        "query_id", *agreement_metrics(), COSINE_MOMENTS.mean_y().alias("mean_score")
    )


def agreement_by_category(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up the metrics to every node of the category tree. The root has path '' and depth 0.

    Pairs are pre-aggregated by product and then by category before being exploded to one row per level.
    """
    categories = products.groupBy("product_id").agg(
        F.min("category_hierarchy").alias("hierarchy")
    )
    leaves = (
        pairs.groupBy("product_id")
        .agg(*COSINE_MOMENTS.of_rows())
        .join(categories, "product_id", "left")
        .groupBy("hierarchy")
        .agg(F.count("*").alias("products"), *COSINE_MOMENTS.merged())
        .withColumn("levels", category_levels("hierarchy"))
    )
    nodes = (
        leaves.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("levels"))))
        .groupBy(
            F.array_join(F.slice("levels", 1, "depth"), " / ").alias("path"), "depth"
        )
        .agg(F.sum("products").alias("products"), *COSINE_MOMENTS.merged())
    )
    return nodes.select("path", "depth", "products", *agreement_metrics())


def agreement_by_encoder(
    text_pairs: JudgedPairs, encoders: Mapping[str, Encoder]
) -> DataFrame:
    """Compute the metrics for each ``encoder`` on the same text pairs. ``zero_pairs`` counts those it cannot encode."""
    aggregates, rows = [], []
    for name in encoders:
        moments = Moments(f"{name}_cosine", weight="weight")
        aggregates += [
            *moments.of_rows(),
            F.expr(f"sum(weight) FILTER (WHERE {name}_blind) AS {name}_zero_pairs"),
        ]
        zero_pairs = F.coalesce(f"{name}_zero_pairs", F.lit(0)).alias("zero_pairs")
        rows.append(
            F.struct(
                F.lit(name).alias("encoder"), *agreement_metrics(moments), zero_pairs
            )
        )
    return (
        with_text_cosines(text_pairs, encoders)
        .agg(*aggregates)
        .select(F.inline(F.array(*rows)))
    )


def rank_agreement(pairs: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Compute the exact Spearman correlation and ROC AUC, accounting for ties.

    Pairs are counted by quantized cosine and grade. A running total over those levels gives every
    cosine its average rank, and both metrics are derived from the rank sums of the three grades.
    """
    count_exprs = [
        f"sum(if(score = {score}D, {weight_col or 1}, 0)) AS {grade}"
        for grade, score in GRADE_SCORES.items()
    ]
    level_counts = pairs.groupBy(quantize_similarity("cosine").alias("level")).agg(
        *map(F.expr, count_exprs)
    )
    sliced = materialize(
        level_counts.withColumn(
            "slice", F.floor(F.col("level") / _LEVELS_PER_SLICE).cast("int")
        )
    )
    pair_count = F.expr("exact + partial + irrelevant")
    centred_rank = F.col("up_to") - (pair_count + F.col("up_to_total")) / 2
    rank_sums = running_total(sliced, ["level"], pair_count, "up_to").agg(
        *(F.coalesce(F.sum(grade), F.lit(0)).alias(grade) for grade in GRADE_SCORES),
        *(
            F.sum(F.col(grade) * centred_rank).alias(f"{grade}_ranks")
            for grade in GRADE_SCORES
        ),
        F.sum(pair_count * centred_rank**2).alias("rank_squares"),
    )

    exact = F.col("exact")
    partial = F.col("partial")
    irrelevant = F.col("irrelevant")
    grade_ranks = {
        "exact": (partial + irrelevant) / 2,
        "partial": (irrelevant - exact) / 2,
        "irrelevant": -(exact + partial) / 2,
    }
    covariance = sum(
        rank * F.col(f"{grade}_ranks") for grade, rank in grade_ranks.items()
    )
    grade_sum_of_squares = sum(
        rank**2 * F.col(grade) for grade, rank in grade_ranks.items()
    )
    return rank_sums.select(
        pair_count.alias("pairs"),
        (exact + partial).alias("relevant_pairs"),
        F.try_divide(
            covariance, F.sqrt("rank_squares") * F.sqrt(grade_sum_of_squares)
        ).alias("spearman"),
        F.expr(
            "0.5D + try_divide(exact_ranks + partial_ranks, double(exact + partial) * irrelevant) AS auc"
        ),
    )


def precision_by_cutoff(pairs: DataFrame, cutoff_percents: Sequence[int]) -> DataFrame:
    """For each cosine cut-off, count the pairs at or above it and compute their precision and recall."""
    count_exprs = [
        F.expr(
            f"""struct({percent} AS cutoff_percent,
                       count_if(cosine >= {percent / 100}D) AS kept,
                       count_if(cosine >= {percent / 100}D AND score > 0) AS kept_relevant)"""
        )
        for percent in cutoff_percents
    ]
    totals = pairs.agg(
        F.array(*count_exprs).alias("cutoffs"),
        F.count_if(F.col("score") > 0).alias("relevant"),
    )
    return (
        totals.select(F.inline("cutoffs"), "relevant")
        .withColumn("kept_precision", F.try_divide("kept_relevant", "kept"))
        .withColumn("kept_recall", F.try_divide("kept_relevant", "relevant"))
        .drop("relevant")
    )


def cosine_quantiles(
    pairs: DataFrame, percentiles: Sequence[int], accuracy: int = 2000
) -> DataFrame:
    """Compute approximate cosine quantiles per grade, with a relative rank error of at most 1/``accuracy``."""
    quantiles = F.percentile_approx(
        "cosine", [percentile / 100 for percentile in percentiles], accuracy
    )
    per_grade = pairs.groupBy("score").agg(
        F.count("*").alias("pairs"), quantiles.alias("quantiles")
    )
    quantile_map = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    exploded = per_grade.select(
        grade_name().alias("grade"),
        "pairs",
        F.explode(quantile_map).alias("pct", "cosine"),
    )
    return exploded.select("grade", "pct", "pairs", "cosine")


def bootstrap_gain_interval(
    pairs: DataFrame, num_resamples: int = 2000, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute the correlation gain of ``tuned_cosine`` over ``cosine``, with a query-level bootstrap confidence interval.

    The pairs are scanned once and aggregated into per-query moments. Each resample only sums the sampled moments.
    """
    moments = pairs.groupBy("query_id").agg(
        *COSINE_MOMENTS.of_rows(), *TUNED_COSINE_MOMENTS.of_rows()
    )
    per_query = with_row_number(moments, ["query_id"], "position")
    num_queries = per_query.count()

    # Resample 0 includes every query exactly once, so it gives the observed gain.
    sample_size = max(num_queries, 1)
    samples = pairs.sparkSession.range((num_resamples + 1) * num_queries).selectExpr(
        f"id DIV {sample_size} AS resample",
        f"if(id < {sample_size}, id, pmod(xxhash64({seed}L, id), {sample_size})) + 1 AS position",
    )
    gains = (
        samples.join(broadcast_if_few_rows(per_query, num_queries), "position")
        .groupBy("resample")
        .agg(*COSINE_MOMENTS.merged(), *TUNED_COSINE_MOMENTS.merged())
        .select(
            "resample",
            (TUNED_COSINE_MOMENTS.correlation() - COSINE_MOMENTS.correlation()).alias(
                "gain"
            ),
        )
    )
    is_observed = F.col("resample") == 0
    tail_probability = (1 - confidence) / 2
    return gains.agg(
        F.lit(num_queries).cast("bigint").alias("queries"),
        F.max(F.when(is_observed, F.col("gain"))).alias("gain"),
        F.percentile(F.when(~is_observed, F.col("gain")), tail_probability).alias(
            "gain_low"
        ),
        F.percentile(F.when(~is_observed, F.col("gain")), 1 - tail_probability).alias(
            "gain_high"
        ),
    )


def conflicting_judgments(judgments: DataFrame) -> DataFrame:
    """Return pairs with conflicting scores, with their vote counts, mean score and majority score (the lowest on ties)."""
    scores = {
        "exact_rows": GRADE_SCORES["exact"],
        "partial_rows": GRADE_SCORES["partial"],
        "zero_rows": 0.0,
    }
    votes = (
        scored_judgments(judgments)
        .groupBy("query_id", "product_id")
        .agg(
            F.count("*").alias("judged_rows"),
            *(
                F.count_if(F.col("score") == score).alias(name)
                for name, score in scores.items()
            ),
            F.avg("score").alias("mean_score"),
        )
    )
    max_votes = F.greatest(*scores)
    majority_score = F.least(
        *(F.when(F.col(name) == max_votes, score) for name, score in scores.items())
    )
    return votes.where(max_votes < F.col("judged_rows")).withColumn(
        "majority_score", majority_score
    )


def _unpivot_variants(variants: Mapping[str, Moments]) -> Column:
    rows = [
        F.struct(F.lit(name).alias("variant"), *agreement_metrics(moments))
        for name, moments in variants.items()
    ]
    return F.inline(F.array(*rows))
