"""Index precomputed vectors under a learned linear projection, which is stored so it can be applied to queries."""

from __future__ import annotations

import hashlib
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.bounded import create_local_dataframe
from shelfscout.functions.vectors import is_nonzero
from shelfscout.matrices import to_vectors, unit_rows, to_matrix_or_zeros
from shelfscout.operators.neighbours import TOP_K, nearest
from shelfscout.operators.scoring import ScoringConfig
from shelfscout.sources.index import EmptyBuildError, VectorIndex
from shelfscout.sources.tables import publish_table, load_published_table


def save_matrix(
    spark: SparkSession, matrix: np.ndarray, directory: str, name: str
) -> DataFrame:
    """Publish a matrix as an (in_dim, out_dim, weight) table and return the table."""
    in_dim, out_dim = np.indices(matrix.shape).reshape(2, -1)
    columns = {"in_dim": in_dim, "out_dim": out_dim, "weight": matrix.ravel()}
    return publish_table(
        create_local_dataframe(
            spark, "in_dim int, out_dim int, weight double", columns
        ),
        directory,
        name,
    )


def load_matrix(spark: SparkSession, directory: str, name: str) -> np.ndarray:
    entries = load_published_table(spark, directory, name).toPandas()
    return entries.pivot(index="in_dim", columns="out_dim", values="weight").to_numpy()


def with_mapping(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Project vectors into ``mapped`` (raw) and ``embedding`` (L2-normalized), dropping invalid or zero results."""

    @F.arrow_udf("mapped array<double>, embedding array<double>")
    def map_vectors(embeddings: pa.Array) -> pa.Array:
        # Unlike a blocked matmul, einsum gives bit-identical results for equal vectors regardless of row position.
        mapped = np.einsum(
            "ij,jk->ik", to_matrix_or_zeros(embeddings, len(matrix)), matrix
        )
        return pa.StructArray.from_arrays(
            [to_vectors(mapped), to_vectors(unit_rows(mapped))], ["mapped", "embedding"]
        )

    projected = vectors.withColumn(
        "image", map_vectors.asNondeterministic()("embedding")
    )
    return projected.select(*vectors.drop("embedding").columns, "image.*").where(
        is_nonzero("mapped")
    )


class MappedIndex:
    """A variant of the index at ``path`` whose snapshot references the projection matrix stored alongside it."""

    def __init__(self, spark: SparkSession, path: str, variant: str):
        self.index = VectorIndex(spark, path, variant)
        self._spark = spark
        self._matrices = f"{path}/{variant}/matrices"

    def build(self, products: DataFrame, matrix: np.ndarray) -> None:
        """Overwrite the variant with the projected (product_id, embedding) rows, unless the result is empty."""
        digest = hashlib.sha256(matrix.tobytes()).hexdigest()
        save_matrix(self._spark, matrix, self._matrices, digest)
        with suppress(EmptyBuildError):
            self.index.create(
                with_mapping(products, matrix),
                {"kind": "map", "width": matrix.shape[1], "digest": digest},
            )

    def matrix(self) -> np.ndarray:
        """Return the current build's projection matrix, or a 1x1 zero matrix if there is no build."""
        encoder_identity = self.index.snapshot().encoder
        return (
            load_matrix(self._spark, self._matrices, encoder_identity["digest"])
            if encoder_identity
            else np.zeros((1, 1))
        )

    def search(self, queries: DataFrame, k: int = TOP_K) -> DataFrame:
        """Project (query_id, embedding) rows and return their hits as (query_id, rank, product_id, distance)."""
        matrix = self.matrix()
        return nearest(
            with_mapping(queries, matrix).drop("mapped"),
            self.index.read(),
            ScoringConfig(matrix.shape[1]),
            k,
        )
