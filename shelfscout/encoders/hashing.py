"""Feature hashing encoder (Weinberger et al., 2009): signed token counts in a fixed number of buckets.

It needs no trained model. Matching is lexical, not semantic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.encoders.base import Encoder
from shelfscout.encoders.tokenizing import TokenOccurrences, iter_text_chunks
from shelfscout.matrices import Lists, element_rows, to_lists, to_vectors

BUCKETS = 1024


class HashingEncoder(Encoder):
    """Maps each token's MD5 to a bucket (first eight hex digits) and a sign (positive if the ninth is below 8)."""

    kind = "hashing"

    def __init__(self, buckets: int = BUCKETS):
        self.width = buckets

    @classmethod
    def load(cls, spark: SparkSession, path: str, settings: dict) -> HashingEncoder:
        return cls(settings["buckets"])

    def encode(
        self, df: DataFrame, text_col: str, output_col: str = "embedding"
    ) -> DataFrame:
        buckets = self.width

        @F.arrow_udf("array<double>")
        def hash_to_vector(texts: pa.Array) -> pa.Array:
            return to_vectors(
                _normalized_weights(
                    _bucket_sums(texts, buckets), pa.array(range(buckets), pa.int32())
                )
            )

        return df.withColumn(output_col, hash_to_vector.asNondeterministic()(text_col))

    def bucket_sums(self, text_col: str) -> Column:
        """Return a sparse vector column: the nonzero ``buckets``, their ``weights``, and the L2 ``norm``."""
        buckets = self.width

        @F.arrow_udf("buckets array<int>, weights array<int>, norm double")
        def hash_to_buckets(texts: pa.Array) -> pa.Array:
            return _bucket_sums(texts, buckets)

        return hash_to_buckets.asNondeterministic()(text_col)

    def bucket_sums_function(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that computes ``bucket_sums`` for a batch of texts inside a task."""
        return partial(_bucket_sums, buckets=self.width)

    def _save_weights(self, spark: SparkSession, path: str) -> dict:
        return {"buckets": self.width}


def read_asked_buckets(
    queries: Lists, width: int
) -> tuple[np.ndarray, Callable[[Lists], np.ndarray]]:
    """Convert query ``bucket_sums`` to a dense matrix and return it with a matching converter for products.

    Vectors are normalized, then restricted to the buckets the queries use. This preserves the dot products,
    which are the cosine similarities.
    """
    query_buckets = pc.unique(pc.list_flatten(pc.struct_field(queries, "buckets")))
    return _normalized_weights(
        queries, query_buckets
    ), lambda products: _normalized_weights(products, query_buckets)


def _normalized_weights(
    sparse_vectors: Lists, selected_buckets: pa.Array
) -> np.ndarray:
    """L2-normalize sparse vectors and return their ``selected_buckets`` as a dense matrix."""
    buckets, weights, norms = (
        pc.struct_field(sparse_vectors, name) for name in ("buckets", "weights", "norm")
    )
    columns = np.asarray(
        pc.index_in(pc.list_flatten(buckets), selected_buckets).fill_null(-1)
    )
    is_selected = columns >= 0
    rows = element_rows(buckets)[is_selected]
    matrix = np.zeros((len(sparse_vectors), len(selected_buckets)))
    matrix[rows, columns[is_selected]] = (
        np.asarray(pc.list_flatten(weights))[is_selected] / np.asarray(norms)[rows]
    )
    return matrix


def _bucket_sums(texts: pa.Array, buckets: int) -> pa.Array:
    return pa.concat_arrays(
        [_chunk_bucket_sums(chunk, buckets) for chunk in iter_text_chunks(texts)]
    )


def _chunk_bucket_sums(texts: pa.Array, buckets: int) -> pa.Array:
    """Compute the bucket sums for one chunk, hashing each distinct token once."""
    tokens = TokenOccurrences.in_texts(texts)
    digests = [
        hashlib.md5(token.encode(), usedforsecurity=False).hexdigest()
        for token in tokens.distinct.to_pylist()
    ]
    token_buckets = np.array(
        [int(digest[:8], 16) % buckets for digest in digests], dtype=np.int64
    )
    token_signs = np.array([1 if digest[8] < "8" else -1 for digest in digests])

    flat_indices, inverse = np.unique(
        tokens.rows * buckets + token_buckets[tokens.numbers], return_inverse=True
    )
    sums = np.bincount(inverse, token_signs[tokens.numbers])
    (rows, nonzero_buckets), weights = (
        np.divmod(flat_indices[sums != 0], buckets),
        sums[sums != 0],
    )
    lengths = np.bincount(rows, minlength=len(texts))
    list_arrays = [
        to_lists(values.astype(np.int32), lengths)
        for values in (nonzero_buckets, weights)
    ]
    norms = np.sqrt(np.bincount(rows, weights**2, len(texts)))
    return pa.StructArray.from_arrays(
        [*list_arrays, norms], ["buckets", "weights", "norm"]
    )
