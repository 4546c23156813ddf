"""Fine-tune a sentence model by training a linear layer on top of its frozen network.

The pairs are globally shuffled and split into mini-batches. Model replicas (the ``lane`` column) train in parallel on one
batch each per step, and their layers and optimiser states are averaged a few times per epoch (local SGD; Stich, 2019).
The replica count depends only on the number of batches, so the result is independent of the cluster and partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.bounded import get_shuffle_partitions, store_and_weigh, get_task_bytes
from shelfscout.encoders import SentenceModelEncoder
from shelfscout.matrices import row_dots, row_norms, rows_by_value, to_matrix
from shelfscout.operators.batching import TRAINING_BATCH_SIZE, shuffled_pair_batches
from shelfscout.operators.blocks import Block, Blocks
from shelfscout.operators.pairs import JudgedPairs
from shelfscout.operators.skew import salted_join
from shelfscout.tuning.outcome import TuningResult
from shelfscout.workspace import materialize, materialize_with_total

# Steps over which the learning rate ramps up from 0.
WARMUP_STEPS = 100

STAGES = 4

# Maximum steps per replica; more batches add more replicas. This bounds the data a task holds in a training stage.
MAX_LOCAL_STEPS = 2048

# A mini-batch of (vectors, scores, weights), with all query vectors stacked before all product vectors.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LearningRateSchedule:
    """Linear warm-up followed by linear decay to almost 0 at the end of the epoch."""

    peak_rate: float
    warmup_steps: int
    steps: int

    def rate(self, step: int) -> float:
        if step < self.warmup_steps:
            return self.peak_rate * (step + 1) / self.warmup_steps
        return (
            self.peak_rate
            * max(self.steps - step, 1)
            / max(self.steps - self.warmup_steps, 1)
        )


def fine_tune(
    encoder: SentenceModelEncoder, text_pairs: JudgedPairs, seed: int = 0
) -> TuningResult:
    """Train for one epoch on the cosine loss over all judged text pairs. The frozen network encodes each text once.

    Texts are encoded before being joined to their pairs. Query vectors that fit the broadcast budget are never shuffled.
    """
    products = encoder.encode(text_pairs.products, "product_text", "products")
    width = encoder.width
    batches_df = shuffled_pair_batches(
        replace(text_pairs, products=products), TRAINING_BATCH_SIZE, seed
    )
    batches_df, num_pairs = materialize_with_total(
        batches_df.select("batch_no", "query", "products", "score"), F.lit(1)
    )
    query_texts = text_pairs.queries.select("query").distinct()
    queries, can_broadcast = store_and_weigh(
        encoder.encode_distinct(query_texts, "query", "queries")
    )
    if not can_broadcast:
        batches_df = materialize(
            salted_join(batches_df, queries.hint("merge"), "query").drop("query")
        )
        queries = None
    layer = train_layer(
        batches_df, math.ceil(num_pairs / TRAINING_BATCH_SIZE), width, queries=queries
    )
    return TuningResult(
        encoder.with_layer(layer),
        Blocks(
            _with_queries(batches_df, queries),
            lambda rows: [_build_embedding_block(rows, width)],
        ),
        before=lambda block: (block["queries"], block["products"]),
        after=lambda block: (block["queries"] @ layer, block["products"] @ layer),
    )


def train_layer(
    batches_df: DataFrame,
    num_batches: int,
    width: int,
    warmup_steps: int = WARMUP_STEPS,
    peak_rate: float = 0.005,
    queries: DataFrame | None = None,
) -> np.ndarray:
    """Train an identity-initialised layer for one epoch on materialized (batch_no, queries, products, score) rows.

    If ``queries``, a small (query, queries) lookup table, is given, pairs carry the ``query`` join key instead of its vector.
    Product vectors are shuffled to the replicas in single precision, matching the network's hidden states.
    """
    num_replicas = max(
        math.ceil(math.sqrt(num_batches) / 16),
        math.ceil(num_batches / MAX_LOCAL_STEPS),
        1,
    )
    schedule = LearningRateSchedule(
        peak_rate, warmup_steps, math.ceil(num_batches / num_replicas)
    )
    steps_per_stage = max(math.ceil(schedule.steps / STAGES), 1)
    scheduled_df = batches_df.selectExpr(
        "*",
        f"batch_no DIV {num_replicas} AS step",
        f"batch_no % {num_replicas} AS lane",
    )
    scheduled_df = scheduled_df.withColumn(
        "products", F.col("products").cast("array<float>")
    ).drop("batch_no")
    stage_bytes = num_replicas * steps_per_stage * TRAINING_BATCH_SIZE * 4 * width
    spark = batches_df.sparkSession
    num_partitions = min(
        max(get_shuffle_partitions(spark), stage_bytes // get_task_bytes(spark)),
        num_replicas,
    )
    state = np.stack(
        [np.eye(width), np.zeros((width, width)), np.zeros((width, width))]
    )
    for start in range(0, schedule.steps, steps_per_stage):
        stage_df = scheduled_df.where(
            F.col("step").between(start, start + steps_per_stage - 1)
        ).repartition(num_partitions, "lane")
        state = _train_stage(_with_queries(stage_df, queries), state, schedule)
    return state[0]


def batch_gradient(layer: np.ndarray, batch: Batch) -> np.ndarray:
    """Return the gradient, with respect to ``layer``, of the weighted mean squared error between cosines and scores."""
    vectors, scores, weights = batch
    projected = vectors @ layer
    norms = row_norms(projected)
    unit_vectors = (projected / norms).reshape(2, len(scores), -1)
    cosines = row_dots(*unit_vectors)
    cosine_grad = 2 * weights * (cosines - scores) / weights.sum()
    tangent_grad = cosine_grad[:, None] * (
        unit_vectors[::-1] - cosines[:, None] * unit_vectors
    )
    return vectors.T @ (tangent_grad.reshape(projected.shape) / norms)


def _with_queries(pairs: DataFrame, queries: DataFrame | None) -> DataFrame:
    return (
        pairs
        if queries is None
        else pairs.join(F.broadcast(queries), "query").drop("query")
    )


def _train_stage(
    stage_df: DataFrame, state: np.ndarray, schedule: LearningRateSchedule
) -> np.ndarray:
    """Train each replica and return their mean ``state``: the layer and both Adam moments (Kingma and Ba, 2015)."""
    broadcast_state = stage_df.sparkSession.sparkContext.broadcast(state)

    def train_replica(rows: pa.Table) -> pa.Table:
        layer, first_moment, second_moment = broadcast_state.value
        block = _build_embedding_block(rows, len(layer))
        for step, indices in rows_by_value(np.asarray(rows["step"])):
            vectors = np.concatenate(
                [block["queries"][indices], block["products"][indices]]
            )
            gradient = batch_gradient(
                layer, (vectors, block["scores"][indices], block["weights"][indices])
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.999 * second_moment + 0.001 * gradient**2
            step_size = (
                schedule.rate(step)
                * math.sqrt(1 - 0.999 ** (step + 1))
                / (1 - 0.9 ** (step + 1))
            )
            layer = layer - step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
        return pa.table(
            {
                "position": np.arange(3 * layer.size),
                "value": np.ravel([layer, first_moment, second_moment]),
            }
        )

    replica_states_df = stage_df.groupBy("lane").applyInArrow(
        train_replica, "position bigint, value double"
    )
    mean_state = (
        replica_states_df.groupBy("position")
        .agg(F.avg("value").alias("value"))
        .toArrow()
        .sort_by("position")
    )
    broadcast_state.unpersist()
    return np.reshape(mean_state["value"], state.shape)


def _build_embedding_block(rows: pa.Table | pa.RecordBatch, width: int) -> Block:
    embeddings = {
        name: to_matrix(rows[name], width) for name in ("queries", "products")
    }
    indices = np.arange(len(rows))
    scores = np.asarray(rows["score"])
    return embeddings | {
        "query_rows": indices,
        "product_rows": indices,
        "scores": scores,
        "weights": np.ones(len(rows)),
    }
