"""An encoder that sums learned token embeddings."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfscout.bounded import get_broadcast_bytes
from shelfscout.encoders.base import Encoder, apply_to_distinct_texts
from shelfscout.encoders.tokenizing import TokenOccurrences, iter_text_chunks
from shelfscout.functions.text import tokens
from shelfscout.functions.vectors import normalize
from shelfscout.matrices import to_matrix, to_vectors, unit_rows
from shelfscout.operators.skew import salted_join

WEIGHTS_SCHEMA = "token string, vector array<float>"


class Vocabulary(NamedTuple):
    """Sorted tokens and their embedding matrix, with one row per token."""

    tokens: pa.Array
    vectors: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a (tokens, known_tokens, embedding) struct for each text."""
        return pa.concat_arrays(
            [self._encode_portion(chunk) for chunk in iter_text_chunks(texts)]
        )

    def _encode_portion(self, texts: pa.Array) -> pa.Array:
        occurrences = TokenOccurrences.in_texts(texts)
        counts = occurrences.counts(self.tokens)
        columns = [
            occurrences.per_text(),
            counts.row_sums().astype(np.int64),
            to_vectors(unit_rows(counts @ self.vectors)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["tokens", "known_tokens", "embedding"]
        )


class TokenVectorEncoder(Encoder):
    """Encodes a text as the L2-normalized sum of its in-vocabulary token vectors.

    ``weights`` has columns (token, vector). A vocabulary within the broadcast threshold is broadcast, so
    encoding needs no shuffle. A larger one is joined to the tokens instead.
    """

    kind = "token_vectors"

    def __init__(self, weights: DataFrame, width: int):
        self.weights = weights
        self.width = width

    @classmethod
    def from_table(
        cls, token_vectors_df: DataFrame, vector_col: str = "base_vector"
    ) -> TokenVectorEncoder:
        """Create an encoder from ``vector_col`` of a token table. Tokens with a null vector are out of vocabulary."""
        weights = token_vectors_df.select(
            "token", F.col(vector_col).alias("vector")
        ).dropna(subset=["vector"])
        first_row = weights.select(F.size("vector").alias("width")).first()
        if first_row is None:
            raise ValueError(f"The column '{vector_col}' holds no token vector.")
        return cls(weights, first_row.width)

    @classmethod
    def load(cls, spark: SparkSession, path: str, settings: dict) -> TokenVectorEncoder:
        return cls(
            spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{path}/weights.parquet"),
            settings["width"],
        )

    @cached_property
    def vocabulary(self) -> Vocabulary | None:
        """The weights collected to the driver, or None if they exceed the broadcast threshold."""
        if self._summary.bytes > get_broadcast_bytes(self.weights.sparkSession):
            return None
        table = self.weights.toArrow().sort_by("token")
        return Vocabulary(
            table["token"].combine_chunks(), to_matrix(table["vector"], self.width)
        )

    def encode(
        self, df: DataFrame, text_col: str, output_col: str = "embedding"
    ) -> DataFrame:
        return (
            self._with_encoding(df, text_col)
            .withColumn(output_col, F.col("encoding.embedding"))
            .drop("encoding")
        )

    def task_function(self) -> Callable[[pa.Array], pa.Array] | None:
        if self.vocabulary is None:
            return None
        broadcast_vocab = self._shared_vocabulary
        return (
            lambda texts: Vocabulary(*broadcast_vocab.value)
            .encode(texts)
            .field("embedding")
        )

    def encode_with_counts(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``tokens`` (total occurrences), ``known_tokens`` (in-vocabulary occurrences) and ``embedding``."""
        return self._with_encoding(df, text_col).select(*df.columns, "encoding.*")

    @cached_property
    def _summary(self) -> Row:
        size_sql = (
            f"coalesce(sum({72 + 8 * self.width} + octet_length(token)), 0) AS bytes"
        )
        return self.weights.selectExpr(
            size_sql, "hex(bit_xor(xxhash64(token, vector))) AS digest"
        ).first()

    def _digest(self) -> str:
        return self._summary.digest

    def _save_weights(self, spark: SparkSession, path: str) -> dict:
        self.weights.select(
            "token", F.col("vector").cast("array<float>")
        ).write.parquet(f"{path}/weights.parquet")
        return {"width": self.width}

    def _with_encoding(self, df: DataFrame, text_col: str) -> DataFrame:
        if self.vocabulary is None:
            return apply_to_distinct_texts(df, text_col, self._encode_by_join)
        return df.withColumn("encoding", self._encode_in_task(text_col))

    @cached_property
    def _shared_vocabulary(self) -> Broadcast:
        return self.weights.sparkSession.sparkContext.broadcast(tuple(self.vocabulary))

    @cached_property
    def _encode_in_task(self) -> Callable[[str], Column]:
        broadcast_vocab = self._shared_vocabulary

        @F.arrow_udf("tokens bigint, known_tokens bigint, embedding array<double>")
        def sum_token_vectors(texts: pa.Array) -> pa.Array:
            return Vocabulary(*broadcast_vocab.value).encode(texts)

        # Mark the UDF nondeterministic so Spark doesn't evaluate it twice when filtering on its result.
        return sum_token_vectors.asNondeterministic()

    def _encode_by_join(self, texts_df: DataFrame) -> DataFrame:
        tokens_df = texts_df.select(
            "text_key", F.explode(tokens("text")).alias("token")
        )
        matched_df = salted_join(
            tokens_df, self.weights.select("token", "vector"), "token"
        )
        token_counts_df = texts_df.select(
            "text_key", F.size(tokens("text")).alias("tokens")
        )
        sums_sql = ", ".join(
            f"coalesce(sum(vector[{dim}]), 0D)" for dim in range(self.width)
        )
        totals_df = (
            token_counts_df.unionByName(matched_df, allowMissingColumns=True)
            .groupBy("text_key")
            .agg(
                F.sum("tokens").alias("tokens"),
                F.count("vector").alias("known_tokens"),
                F.expr(f"array({sums_sql})").alias("total"),
            )
        )
        encoding = F.struct(
            "tokens", "known_tokens", normalize("total").alias("embedding")
        )
        return totals_df.select("text_key", encoding.alias("encoding"))
