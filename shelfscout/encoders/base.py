"""Base class and shared helpers for text encoders."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.functions.vectors import is_nonzero
from shelfscout.operators.skew import salted_join
from shelfscout.sources.ledger import CommitLog
from shelfscout.workspace import materialize, generate_unique_id


class Encoder(ABC):
    """Encodes texts as unit vectors of ``width`` doubles. A text with no usable tokens maps to the zero vector."""

    kind: ClassVar[str]
    width: int

    @abstractmethod
    def encode(
        self, df: DataFrame, text_col: str, output_col: str = "embedding"
    ) -> DataFrame:
        """Add ``output_col`` with the embedding of ``text_col``. Nulls are treated as empty strings."""

    def encode_readable(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``embedding`` and drop rows with a zero vector, which can be neither queries nor search results."""
        return self.encode(df, text_col).where(is_nonzero("embedding"))

    def task_function(self) -> Callable[[pa.Array], pa.Array] | None:
        """Return a function that encodes a batch of texts inside a task, or None if unsupported."""
        return None

    @property
    def identity(self) -> dict:
        """The encoder fingerprint stored with an index. Equal for encoders that produce the same vectors."""
        return {"kind": self.kind, "width": self.width, "digest": self._digest()}

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder and its weights as the latest version in ``path``. Writing the metadata commits it."""
        version_dir = generate_unique_id()
        settings = self._save_weights(spark, f"{path}/{version_dir}")
        CommitLog(spark, f"{path}/saves").append(
            {"kind": self.kind, "folder": version_dir, "settings": settings}
        )

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str, settings: dict) -> Encoder:
        """Load a saved encoder of this kind."""

    def _digest(self) -> str | None:
        """Return a checksum of the weights, or None if there are none."""
        return None

    @abstractmethod
    def _save_weights(self, spark: SparkSession, path: str) -> dict:
        """Write any weights under ``path`` and return the settings that ``load`` needs."""


def read_encoder_metadata(spark: SparkSession, path: str) -> dict:
    """Return the kind, folder and settings of the latest encoder saved in ``path``."""
    return CommitLog(spark, f"{path}/saves").newest()


def apply_to_distinct_texts(
    df: DataFrame, text_col: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an expensive transform to the deduplicated texts and join the result back to every row.

    ``transform`` takes (text_key, text) and returns text_key with the new columns.
    """
    text_or_empty = F.coalesce(text_col, F.lit(""))
    keyed_df = materialize(df.withColumn("text_key", F.sha2(text_or_empty, 256)))
    texts_df = keyed_df.select("text_key", text_or_empty.alias("text")).distinct()
    # Force a sort-merge join: Spark underestimates the size of vectors and must not broadcast them.
    return salted_join(keyed_df, transform(texts_df).hint("merge"), "text_key").drop(
        "text_key"
    )
