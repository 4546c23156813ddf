"""Tuning jobs: fit models to relevance judgments, apply them, and evaluate the improvement."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscout.bounded import create_local_dataframe
from shelfscout.encoders import SentenceModelEncoder
from shelfscout.functions.grades import HOLDOUT, TRAIN
from shelfscout.functions.vectors import display_distance
from shelfscout.operators import evaluation
from shelfscout.operators.mapped_index import (
    MappedIndex,
    load_matrix,
    save_matrix,
    with_mapping,
)
from shelfscout.operators.neighbours import TOP_K, nearest
from shelfscout.operators.ordering import with_row_number
from shelfscout.operators.pairs import vector_pairs, with_cosines
from shelfscout.operators.scoring import ScoringConfig
from shelfscout.operators.skew import fetch_details
from shelfscout.plans import inputs
from shelfscout.sources.index import BASE, TUNED, EmptyBuildError, VectorIndex
from shelfscout.sources.ledger import CommitLog
from shelfscout.sources.metrics_log import METRICS, MetricsLog
from shelfscout.sources.tables import (
    SOURCE_EMBEDDING_DIM,
    load_table,
    publish_table,
    load_published_table,
)
from shelfscout.tuning.descent import MAX_STEPS, TOLERANCE, StoppingCriteria
from shelfscout.tuning.least_squares import cross_validate, fit_dimension_weights
from shelfscout.tuning.projection import fit_projection_matrix
from shelfscout.tuning.reranker import predict_held_out
from shelfscout.tuning.reweighting import (
    weights_to_factors,
    report_clamped,
    reweighted,
    reweight_with_cosine,
)
from shelfscout.tuning.scales import fit_scales
from shelfscout.tuning.sentence_head import fine_tune
from shelfscout.tuning.token_vectors import tune_encoder
from shelfscout.workspace import resolve_output_dir


def fit_reweighting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Fit and save one weight per dimension on the training queries. Negative weights are flagged as ``clamped``."""
    weights = fit_dimension_weights(
        inputs.load_vector_pairs(spark, data_dir, width, TRAIN), width
    )
    report_clamped(weights)
    columns = {"dim_no": range(width), "weight": weights, "clamped": weights < 0}
    weights_df = create_local_dataframe(
        spark, "dim_no int, weight double, clamped boolean", columns
    )
    return publish_table(
        weights_df, resolve_output_dir(spark, output_dir), "fitted_weights"
    )


def apply_reweighting(
    spark: SparkSession, data_dir: str, width: int = SOURCE_EMBEDDING_DIM
) -> DataFrame:
    """Apply the configured dimension weights to each product vector and add its cosine similarity to the original."""
    vectors = load_table(spark, data_dir, "product_vectors")
    factors = inputs.load_scale_factors(spark, data_dir, width)
    tuned_embedding = F.col("embedding").cast("array<float>").alias("tuned_embedding")
    return reweight_with_cosine(vectors, factors).select(
        "product_id", tuned_embedding, "cosine_to_base"
    )


def tuned_index_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_K,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Build and search the base and tuned index variants, adding each hit's rank in the other variant."""
    queries, products = inputs.load_vector_tables(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/index"

    def build_and_search(variant: str, factors: np.ndarray) -> DataFrame:
        with suppress(EmptyBuildError):
            metadata = {
                "kind": "reweighting",
                "width": width,
                "factors": factors.tolist(),
            }
            VectorIndex(spark, path, variant).create(
                reweighted(products, factors), metadata
            )
        hits = nearest(
            reweighted(queries, factors),
            VectorIndex(spark, path, variant).read(),
            ScoringConfig(width),
            k,
        )
        return hits.select(F.lit(variant).alias("variant"), "*")

    base = build_and_search(BASE, np.ones(width))
    tuned = build_and_search(TUNED, inputs.load_scale_factors(spark, data_dir, width))
    rank_sum = F.sum("rank").over(Window.partitionBy("query_id", "product_id"))
    return base.unionByName(tuned).withColumn(
        "other_rank", F.nullifzero((rank_sum - F.col("rank")).cast("int"))
    )


def compare_variants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Log and compare quality metrics for the base and reweighted vectors on each split (training and holdout)."""
    log = MetricsLog(spark, f"{resolve_output_dir(spark, output_dir)}/metrics")
    metrics = log.read(
        log.append(
            evaluation.agreement_by_split_and_variant(
                _reweighted_pairs(spark, data_dir, width)
            )
        )
    )
    agg_exprs = [
        F.expr(
            f"max(metric_value) FILTER (WHERE variant = '{variant}' AND metric = '{metric}') AS {variant}_{metric}"
        )
        for metric in METRICS
        for variant in (BASE, TUNED)
    ]
    return metrics.groupBy("split", "pairs").agg(*agg_exprs)


def tuning_gain_interval(
    spark: SparkSession,
    data_dir: str,
    resamples: int = 2000,
    seed: int = 0,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Return the correlation gain from reweighting, with a 95% bootstrap confidence interval to assess significance."""
    return evaluation.bootstrap_gain_interval(
        _reweighted_pairs(spark, data_dir, width), resamples, seed=seed
    )


def tuned_pair_scores(
    spark: SparkSession,
    data_dir: str,
    steps: int = 3,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Fit scale factors on the training queries and return each holdout pair's base and tuned cosine similarity."""
    factors = np.array(
        fit_scales(
            inputs.load_vector_pairs(spark, data_dir, width, TRAIN), width, steps
        )[-1]["factors"]
    )
    scored = with_cosines(
        inputs.load_vector_pairs(spark, data_dir, width, HOLDOUT), width, factors
    )
    return scored.withColumnRenamed("cosine", "base_cosine")


def tuning_cross_validation(
    spark: SparkSession,
    data_dir: str,
    penalty_exponents: Sequence[int] = (-6, -5, -4, -3),
    folds: int = 5,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Cross-validate penalties for the dimension weights, with folds split by query, in one pass over the pairs."""
    return cross_validate(
        inputs.load_vector_pairs(spark, data_dir, width),
        width,
        penalty_exponents,
        folds,
    )


def fit_cosine_scales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: int = 10,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Fit scale factors to minimize the cosine loss over all pairs and return the factors and loss after each step.

    Every step is checkpointed to ``output_dir``, so an interrupted run resumes from the last completed step.
    """
    checkpoint_log = CommitLog(spark, f"{resolve_output_dir(spark, output_dir)}/scales")
    history = fit_scales(
        inputs.load_vector_pairs(spark, data_dir, width), width, steps, checkpoint_log
    )
    step_no, dim_no = np.indices((len(history), width)).reshape(2, -1)
    columns = {
        "round_no": step_no,
        "dim_no": dim_no,
        "factor": np.ravel([step["factors"] for step in history]),
        "loss": np.repeat([step["loss"] for step in history], width),
    }
    return create_local_dataframe(
        spark, "round_no int, dim_no int, factor double, loss double", columns
    )


def fit_projection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Fit and save a projection that halves the dimensionality and improves agreement with the training judgments."""
    matrix = fit_projection_matrix(
        inputs.load_vector_pairs(spark, data_dir, width, TRAIN), width, width // 2
    )
    return save_matrix(
        spark, matrix, resolve_output_dir(spark, output_dir), "projection"
    )


def projected_search_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_K,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Fit, save and reload the projection, build the half-dimension index from it, and run every query.

    Each hit includes the projected query and product vectors before L2 normalization.
    """
    job_dir, (queries, products) = resolve_output_dir(
        spark, output_dir
    ), inputs.load_vector_tables(spark, data_dir)
    fit_projection(spark, data_dir, job_dir, width)
    MappedIndex(spark, f"{job_dir}/index", "projected").build(
        products, load_matrix(spark, job_dir, "projection")
    )

    index = MappedIndex(spark, f"{job_dir}/index", "projected")
    hits = index.search(queries, k)
    matrix = index.matrix()
    for entity, vectors in (("query", queries), ("product", products)):
        projected = with_mapping(fetch_details(hits, vectors, f"{entity}_id"), matrix)
        hits = projected.withColumnRenamed("mapped", f"mapped_{entity}").drop(
            "embedding"
        )
    distance = display_distance().alias("distance")
    return hits.select(
        "query_id", "rank", "product_id", distance, "mapped_query", "mapped_product"
    )


def reweighted_search_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_K,
    width: int = SOURCE_EMBEDDING_DIM,
) -> DataFrame:
    """Fit, save and reload the dimension weights, build the index from them, and run every query."""
    job_dir, (queries, products) = resolve_output_dir(
        spark, output_dir
    ), inputs.load_vector_tables(spark, data_dir)
    fit_reweighting(spark, data_dir, job_dir, width)
    factors = weights_to_factors(
        load_published_table(spark, job_dir, "fitted_weights"), width
    )
    MappedIndex(spark, f"{job_dir}/index", "reweighted").build(
        products, np.diag(factors)
    )
    return MappedIndex(spark, f"{job_dir}/index", "reweighted").search(queries, k)


def tune_token_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_steps: int = MAX_STEPS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fine-tune the base encoder on all judged text pairs until it stops improving, and save it for ``load_encoder``."""
    base_encoder = inputs.load_token_encoder(spark, data_dir)
    pairs = inputs.load_text_pairs(spark, data_dir)
    tuned_encoder = tune_encoder(
        base_encoder, pairs, StoppingCriteria(most_steps, tolerance)
    ).encoder
    tuned_encoder.save(spark, resolve_output_dir(spark, output_dir))
    return tuned_encoder.weights.withColumnRenamed("vector", "tuned_vector")


def fine_tune_sentence_model(
    spark: SparkSession, data_dir: str, model_path: str, output_dir: str | None = None
) -> DataFrame:
    """Train a head on top of the ONNX sentence model at ``model_path`` for one epoch, and save both.

    Returns the quality metrics and loss over all judged text pairs, before and after fine-tuning.
    """
    result = fine_tune(
        SentenceModelEncoder(spark, model_path), inputs.load_text_pairs(spark, data_dir)
    )
    result.encoder.save(spark, resolve_output_dir(spark, output_dir))
    return result.figures()


def learned_reranker(
    spark: SparkSession, data_dir: str, width: int = SOURCE_EMBEDDING_DIM
) -> DataFrame:
    """Fit a relevance model on the training queries and rerank the judged products for each holdout query."""
    products, queries, judgments = inputs.load_graded_tables(spark, data_dir)
    pairs = vector_pairs(
        judgments, *inputs.load_vector_tables(spark, data_dir), width, distinct=True
    )
    predictions = predict_held_out(pairs, products, queries, width)
    return with_row_number(
        predictions, [F.desc("predicted"), "product_id"], "rank", ["query_id"]
    )


def _reweighted_pairs(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    factors = inputs.load_scale_factors(spark, data_dir, width)
    return with_cosines(
        inputs.load_vector_pairs(spark, data_dir, width), width, factors
    )
