"""Apply per-dimension weights to stored vectors to produce tuned vectors without re-encoding any text."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.matrices import (
    finite_rows,
    row_dots,
    to_vectors,
    unit_rows,
    to_matrix_or_zeros,
)

logger = logging.getLogger(__name__)


def weights_to_factors(dimension_weights: DataFrame, width: int) -> np.ndarray:
    """Return the square root of each dimension's weight, treating missing weights as 1 and negative ones as 0."""
    weights_table = (
        dimension_weights.where(F.col("dim_no").between(0, width - 1))
        .select("dim_no", "weight")
        .toArrow()
    )
    weights = np.ones(width)
    weights[np.asarray(weights_table["dim_no"])] = weights_table["weight"]
    report_clamped(weights)
    return np.sqrt(weights.clip(min=0))


def report_clamped(weights: np.ndarray) -> int:
    """Log and return the number of negative weights. They have no real square root, so their dimensions are zeroed."""
    num_clamped = int((weights < 0).sum())
    level = logging.WARNING if num_clamped else logging.INFO
    logger.log(
        level,
        "%d of %d dimension weights are negative and are clamped to 0",
        num_clamped,
        len(weights),
    )
    return num_clamped


def reweighted(vectors: DataFrame, factors: np.ndarray) -> DataFrame:
    """Scale ``embedding`` by ``factors`` and L2-normalize it, dropping rows without one finite element per factor."""
    return reweight_with_cosine(vectors, factors).drop("cosine_to_base")


def reweight_with_cosine(vectors: DataFrame, factors: np.ndarray) -> DataFrame:
    """Like ``reweighted``, but add ``cosine_to_base``, the similarity to the original vector. Zero vectors stay zero."""

    @F.arrow_udf("embedding array<double>, cosine_to_base double, is_finite boolean")
    def reweight_vector(embeddings: pa.Array) -> pa.Array:
        base = to_matrix_or_zeros(embeddings, len(factors))
        tuned = unit_rows(base * factors)
        columns = [
            to_vectors(tuned),
            row_dots(unit_rows(base), tuned),
            finite_rows(embeddings, len(factors)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["embedding", "cosine_to_base", "is_finite"]
        )

    valid_df = vectors.withColumn(
        "tuned", reweight_vector.asNondeterministic()("embedding")
    ).where("tuned.is_finite")
    return valid_df.withColumns(
        {name: F.col("tuned")[name] for name in ("embedding", "cosine_to_base")}
    ).drop("tuned")
