"""Column expressions for vectors (arrays of floats or doubles). All arithmetic uses double precision.

Validation runs in the JVM. Arithmetic runs on Arrow batches, because Spark has no vector functions and
interprets the lambdas of ``aggregate`` and ``zip_with`` element by element, which is several times slower.
The result is null if a vector is null or contains a null, NaN or infinite element.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscout import matrices
from shelfscout.matrices import Lists, row_dots, row_norms, squared_row_norms

# Similarities are rounded to this many decimals before comparison, so floating-point error does not break ties.
DECIMALS = 9

MEASURES_SCHEMA = "cosine double, dot double, distance double"


def is_finite(vector: str, width: int | None = None) -> Column:
    """True if the vector is non-null, has ``width`` elements (if given) and none is null, NaN or infinite."""
    size_check = (
        f"size({vector}) = {width}" if width is not None else f"{vector} IS NOT NULL"
    )
    # array_contains returns null instead of false when the array contains a null.
    return F.expr(
        f"""coalesce({size_check} AND (size({vector}) = 0 OR (
                NOT array_contains({vector}, float('NaN'))
                AND array_max({vector}) < float('inf') AND array_min({vector}) > float('-inf'))), false)"""
    )


def is_nonzero(vector: str) -> Column:
    """True if the vector has at least one nonzero element."""
    return F.expr(
        f"coalesce(get({vector}, 0) != 0 OR array_max({vector}) > 0 OR array_min({vector}) < 0, false)"
    )


def is_searchable(vector: str, width: int) -> Column:
    """True if the vector is nonzero and has ``width`` finite elements."""
    return is_finite(vector, width) & is_nonzero(vector)


def norm(vector: str) -> Column:
    """Return the Euclidean (L2) norm."""

    @F.arrow_udf("double")
    def vector_norm(vectors: pa.Array) -> pa.Array:
        return pa.array(_norms(vectors), from_pandas=True)

    return vector_norm(vector)


def normalize(vector: str) -> Column:
    """Scale the vector to unit length. Zero vectors are unchanged."""

    @F.arrow_udf("array<double>")
    def unit_vector(vectors: pa.Array) -> pa.Array:
        norms = _norms(vectors)
        lengths = matrices.list_lengths(vectors)
        scaled = np.asarray(pc.list_flatten(vectors)) / np.repeat(
            np.where(norms == 0, 1.0, norms), lengths
        )
        return matrices.to_lists(scaled, lengths, is_null=np.isnan(norms))

    return unit_vector(vector)


def fingerprint(vector: str, width: int) -> Column:
    """Return a 16-byte hash of the vector as a cheaper grouping key, or null if the vector is not searchable."""

    @F.arrow_udf("binary")
    def hash_vector(vectors: pa.Array) -> pa.Array:
        matrix = matrices.to_matrix_or_zeros(vectors, width)
        digests = [
            hashlib.blake2b(row, digest_size=16).digest()
            for row in matrices.row_bytes(matrix).tolist()
        ]
        return pa.array(digests, pa.binary(), mask=~matrix.any(axis=1))

    return hash_vector.asNondeterministic()(vector)


def cosine(left: str, right: str) -> Column:
    """Return the cosine similarity: 0 if either vector is zero, null if the widths differ."""
    return _measures(left, right)["cosine"]


def dot(left: str, right: str) -> Column:
    """Return the dot product, or null if the widths differ."""
    return _measures(left, right)["dot"]


def squared_distance(left: str, right: str) -> Column:
    """Return the squared Euclidean distance, or null if the widths differ."""
    return _measures(left, right)["distance"]


def quantize_similarity(similarity: str) -> Column:
    """Convert a similarity to an integer sort key with ``DECIMALS`` decimal places of precision."""
    return F.rint(F.col(similarity) * 10.0**DECIMALS).cast("bigint")


def display_distance(distance: str = "distance") -> Column:
    """Return the distance, replacing values within rounding error of zero with 0."""
    return F.when(F.col(distance) < 10.0**-DECIMALS, 0.0).otherwise(F.col(distance))


def measure_pairs(
    left: Lists, right: Lists, left_rows: np.ndarray, right_rows: np.ndarray
) -> pa.RecordBatch:
    """Compute the ``MEASURES_SCHEMA`` metrics for row pairs of any matching width. Runs inside a task."""
    measures = np.full((3, len(left_rows)), np.nan)
    for width in filter(
        None, np.intersect1d(matrices.list_lengths(left), matrices.list_lengths(right))
    ):
        left_mask, left_matrix = matrices.vectors_of_width(left, width)
        right_mask, right_matrix = matrices.vectors_of_width(right, width)
        left_indices = np.cumsum(left_mask) - 1
        right_indices = np.cumsum(right_mask) - 1
        pairs = np.flatnonzero(left_mask[left_rows] & right_mask[right_rows])
        for chunk_slice in matrices.chunk_slices(
            len(pairs), matrices.CACHE_BLOCK_ELEMENTS // width
        ):
            chunk = pairs[chunk_slice]
            x = left_matrix[left_indices[left_rows[chunk]]]
            y = right_matrix[right_indices[right_rows[chunk]]]
            with np.errstate(invalid="ignore"):
                dots = row_dots(x, y)
                measures[:, chunk] = (
                    dots / (row_norms(x) * row_norms(y))[:, 0],
                    dots,
                    squared_row_norms(x - y),
                )
    is_invalid = ~np.isfinite(measures).all(axis=0)
    return pa.record_batch(
        [pa.array(values, mask=is_invalid) for values in measures],
        ["cosine", "dot", "distance"],
    )


def _measures(left: str, right: str) -> Column:
    @F.arrow_udf(MEASURES_SCHEMA)
    def compare_vectors(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        rows = np.arange(len(left_vectors))
        return measure_pairs(left_vectors, right_vectors, rows, rows).to_struct_array()

    return compare_vectors(left, right)


def _norms(vectors: pa.Array) -> np.ndarray:
    """Return the L2 norm of each vector, or NaN for null and non-finite vectors."""
    squares = np.square(np.asarray(pc.list_flatten(vectors)), dtype=np.float64)
    norms = np.sqrt(np.bincount(matrices.element_rows(vectors), squares, len(vectors)))
    return np.where(np.isfinite(norms) & np.asarray(vectors.is_valid()), norms, np.nan)
