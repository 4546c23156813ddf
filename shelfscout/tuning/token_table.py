"""Train a token embedding table that is too large to broadcast.

The weights stay in a DataFrame. Each step joins every block of pairs with the vectors of its tokens and sums the
gradients by token. Tokens are deduplicated within a block, so a frequent token costs one row per block. The step size
comes from the curvature along the previous step (Barzilai and Borwein, 1988), so the driver collects only a few sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.matrices import to_matrix, to_vectors
from shelfscout.operators.blocks import Block
from shelfscout.operators.pairs import JudgedPairs
from shelfscout.operators.skew import Salting
from shelfscout.tuning.descent import (
    INITIAL_LOSS_REDUCTION,
    BACKTRACK_FACTOR,
    StoppingCriteria,
)
from shelfscout.tuning.token_blocks import (
    DAMPING,
    block_loss,
    build_token_block,
    compute_token_stats,
)
from shelfscout.workspace import materialize, materialize_with_total

_GRADIENT_SCHEMA = {
    "token": "string",
    "loss": "double",
    "stiffness": "double",
    "gradient": "array<double>",
}


def tune_embedding_table(
    weights: DataFrame, width: int, text_pairs: JudgedPairs, stopping: StoppingCriteria
) -> DataFrame:
    """Minimise the cosine loss on ``text_pairs`` from the initial (token, vector) rows and return (token, seen, vector)."""
    evaluator = _GradientEvaluator(text_pairs, width)
    state_df, loss = evaluator.at(
        weights.select("token", F.col("vector").cast("array<double>"))
    )
    damping = DAMPING * (state_df.agg(F.avg("stiffness")).first()[0] or 0) + 1e-30
    state_df = state_df.withColumn("mobility", 1 / (F.col("stiffness") + damping))
    descent_rate = state_df.selectExpr(
        f"sum(mobility * {_dot_product_sql('gradient', 'gradient')})"
    ).first()[0]
    losses = [loss]
    step_size = INITIAL_LOSS_REDUCTION * loss / descent_rate if descent_rate else 0
    while step_size and not stopping.is_due(losses):
        update_expr = (
            f"transform(gradient, slope -> -{step_size}D * mobility * slope) AS move"
        )
        updates_df = state_df.selectExpr(
            "token", "vector", "mobility", "gradient AS before", update_expr
        )
        candidate_df, loss = evaluator.at(
            updates_df.withColumn(
                "vector", F.expr("zip_with(vector, move, (x, step) -> x + step)")
            )
        )
        if loss < losses[-1]:
            state_df = candidate_df.withColumn(
                "change", F.expr("zip_with(gradient, before, (new, old) -> new - old)")
            )
            step_size_expr = f"try_divide(sum({_dot_product_sql('move', 'change')}), sum(mobility * {_dot_product_sql('change', 'change')}))"
            step_size = (
                max(state_df.selectExpr(step_size_expr).first()[0] or 0, 0)
                or 2 * step_size
            )
        else:
            step_size *= BACKTRACK_FACTOR
        losses.append(min(loss, losses[-1]))
    trained_df = state_df.select(
        "token", F.col("vector").cast("array<float>").alias("trained")
    )
    return weights.join(trained_df, "token", "left").selectExpr(
        "token", "trained IS NOT NULL AS seen", "coalesce(trained, vector) AS vector"
    )


class _GradientEvaluator:
    """Evaluates the loss and gradients using materialized pair blocks and an index of token positions per block."""

    def __init__(self, text_pairs: JudgedPairs, width: int):
        blocks = text_pairs.blocks(lambda batch: [build_token_block(batch)]).stored(
            "scores"
        )
        self._width, self._read = width, blocks.read
        self._blocks = blocks.frame.withColumn(
            "block_no", F.monotonically_increasing_id()
        )
        read_blocks = blocks.read

        def explode_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_no, tokens in zip(
                    batch["block_no"], map(_decode_vocabulary, read_blocks(batch))
                ):
                    positions = {
                        "block_no": pa.repeat(block_no, len(tokens)),
                        "place": np.arange(len(tokens)),
                    }
                    yield pa.record_batch(positions | {"token": tokens})

        self._places = materialize(
            self._blocks.mapInArrow(
                explode_tokens, "block_no bigint, place bigint, token string"
            )
        )
        self._salting = Salting.measure("token", self._places)

    def at(self, weights: DataFrame) -> tuple[DataFrame, float]:
        """Return materialized ``weights`` rows for observed tokens, with gradient and curvature bound, and the total loss."""
        width, read_blocks = self._width, self._read

        def compute_block_gradients(
            serialized_block: pa.Table, embeddings: pa.Table
        ) -> pa.Table:
            if not len(embeddings):
                return pa.table({})
            [block], positions = read_blocks(serialized_block), np.asarray(
                embeddings["place"]
            )
            vectors = np.zeros((len(_decode_vocabulary(block)), width))
            vectors[positions] = to_matrix(embeddings["vector"], width)
            (loss, gradient), (_, curvature) = block_loss(
                block, vectors
            ), compute_token_stats(block, vectors)
            token_losses = np.full(len(embeddings), loss / len(embeddings))
            gradient = to_vectors(gradient[positions].astype(np.float64))
            return pa.table(
                [embeddings["token"], token_losses, curvature[positions], gradient],
                list(_GRADIENT_SCHEMA),
            )

        embeddings_df = self._salting.join(
            self._places, weights.select("token", "vector").hint("merge")
        )
        cogrouped = self._blocks.groupBy("block_no").cogroup(
            embeddings_df.groupBy("block_no")
        )
        block_gradients_df = cogrouped.applyInArrow(
            compute_block_gradients, ", ".join(map(" ".join, _GRADIENT_SCHEMA.items()))
        )
        gradient_sum = F.expr(
            f"array({', '.join(f'sum(gradient[{dim}])' for dim in range(width))}) AS gradient"
        )
        scalar_sums = [F.sum(name).alias(name) for name in ("loss", "stiffness")]
        token_gradients_df = block_gradients_df.groupBy("token").agg(
            gradient_sum, *scalar_sums
        )
        return materialize_with_total(
            weights.join(token_gradients_df, "token"), F.col("loss")
        )


def _decode_vocabulary(block: Block) -> list[str]:
    return block["spellings"].tobytes().decode().split(" ")


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"
