"""Text encoders with a common interface, so every job can take its encoder as an argument."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfscout.encoders.base import Encoder, read_encoder_metadata
from shelfscout.encoders.hashing import HashingEncoder
from shelfscout.encoders.sentence_model import SentenceModelEncoder
from shelfscout.encoders.token_vectors import TokenVectorEncoder

__all__ = [
    "Encoder",
    "HashingEncoder",
    "SentenceModelEncoder",
    "TokenVectorEncoder",
    "load_encoder",
]

_ENCODERS_BY_KIND = {
    encoder.kind: encoder
    for encoder in (HashingEncoder, SentenceModelEncoder, TokenVectorEncoder)
}


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    """Load an encoder of any kind from a directory written by ``Encoder.save``."""
    metadata = read_encoder_metadata(spark, path)
    return _ENCODERS_BY_KIND[metadata["kind"]].load(
        spark, f"{path}/{metadata['folder']}", metadata["settings"]
    )
