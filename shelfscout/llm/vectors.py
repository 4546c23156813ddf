"""Shared helpers for the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.matrices import list_lengths, rows_by_value, to_matrix, unit_rows


def is_valid_vector(vector_col: str = "embedding") -> Column:
    """Return false or null for a vector that is null, empty or all zeros, or has a null or non-finite element."""
    max_abs = F.greatest(F.array_max(vector_col), -F.array_min(vector_col))
    # array_contains returns null rather than false for an array with a null element.
    return (
        ~F.array_contains(vector_col, F.lit(float("nan")).cast("float"))
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def most_common_width(vectors: DataFrame) -> int:
    """Return the most common ``embedding`` dimension, or 1 for an empty DataFrame."""
    return vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 1


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalize valid vectors in double precision, then truncate or zero-pad them to ``dim`` elements."""
    matrix = np.zeros((len(vectors), dim))
    for group_dim, rows in rows_by_value(list_lengths(vectors)):
        group = to_matrix(pc.take(vectors, rows), group_dim)
        matrix[rows, :group_dim] = unit_rows(
            group / np.abs(group).max(axis=1, keepdims=True)
        )[:, :dim]
    return matrix
