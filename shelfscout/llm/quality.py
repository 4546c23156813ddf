"""A text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are unigrams and bigrams of both words and word shapes. A shape encodes only the character classes of a
word's first and last characters, and whether it repeats the previous word. Shape features let the model learn all-caps
text, markup and repetition from a few hundred labels, and generalize to unseen words and languages.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, tanh
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.bounded import broadcast_if_few_rows
from shelfscout.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, run_bounds, mix64
from shelfscout.llm.words import (
    Words,
    limit_arrow_batch_size,
    map_texts,
    iter_text_chunks,
)
from shelfscout.sources import files
from shelfscout.workspace import materialize, materialize_with_total

QUALITY_THRESHOLD = 0.3

_EXAMPLES_PER_LEARNER = 1_000
_MAX_LEARNERS = 8


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix in CSR format with one row per text. ``bounds`` holds the row offsets."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bits: int) -> Features:
        """Extract hashed n-gram features, weighted by sqrt(n-gram count / word count) to normalize for text length."""
        words = Words.of(texts)
        is_first = np.zeros(len(words.hashes) + 1, bool)
        is_first[lengths_to_offsets(words.counts)] = True
        key_type = np.promote_types(np.min_scalar_type(len(texts) << bits), np.uint32)
        row_keys = np.arange(len(texts) + 1, dtype=key_type) << bits
        keys = np.empty((4, len(words.hashes)), key_type)
        for i, tokens in enumerate(
            (words.hashes, _hash_word_shapes(words, is_first[:-1]))
        ):
            previous = np.where(is_first[:-1], GOLDEN_GAMMA, np.roll(tokens, 1))
            keys[2 * i] = tokens >> (64 - bits)
            keys[2 * i + 1] = (previous * GOLDEN_GAMMA + tokens) >> (64 - bits)
        keys |= row_keys[:-1].repeat(words.counts)
        keys = np.sort(keys, axis=None)
        run_offsets = run_bounds(keys)
        keys = keys[run_offsets[:-1]]
        row_offsets = np.searchsorted(keys, row_keys)
        freqs = np.diff(run_offsets).astype(np.float32) / words.counts.astype(
            np.float32
        ).repeat(np.diff(row_offsets))
        return cls(
            row_offsets, (keys & ((1 << bits) - 1)).astype(np.intp), np.sqrt(freqs)
        )

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (self.columns[start:end], self.values[start:end])
            for start, end in pairwise(self.bounds.tolist())
        )


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader optimizer with per-feature learning rates (McMahan et al., 2013).

    The state has two rows: each feature's adjusted gradient sum and its sum of squared gradients. The last feature
    is the intercept.
    """

    rate: float = 2.0
    smoothing: float = 0.2
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, sq_sums = state
        thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return thresholded / ((self.smoothing + np.sqrt(sq_sums)) / self.rate + self.l2)

    def learn(
        self, state: np.ndarray, features: Features, labels: Iterable[int]
    ) -> None:
        """Update ``state`` in place, one example at a time."""
        grad_sums, sq_sums = state
        for (columns, values), label in zip(features.rows(), labels):
            columns = np.append(columns, -1)
            values = np.append(values, np.float32(1))
            active = state.take(columns, axis=1)
            weights = self.weights(active)
            grads = (_logistic(float(weights @ values)) - label) * values
            sq_sums[columns] = new_sq_sums = active[1] + grads * grads
            grad_sums[columns] = (
                active[0]
                + grads
                - (np.sqrt(new_sq_sums) - np.sqrt(active[1])) / self.rate * weights
            )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight for each of ``2 ** bits`` hashed features, then the intercept."""

    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        most_examples: int = 20_000,
        epochs: int = 4,
        bits: int = 19,
        optimizer: Ftrl = Ftrl(),
    ) -> QualityModel:
        """Train on the full ``text`` of the documents labeled 1 or 0 in ``labels`` (doc_id, label).

        If there are more than ``most_examples`` such documents, those with the smallest id hashes are sampled. In each
        epoch, several tasks train on one partition each and their states are averaged. Partitioning and ordering are
        derived from the ids, so training is deterministic.

        Other labels and null ids are ignored. Duplicate labels count once, and conflicting labels are both kept. Null
        text is treated as empty. With no training examples, every text scores 0.5.
        """
        examples, num_learners = _prepare_examples(docs, labels, most_examples)
        state = np.zeros((2, (1 << bits) + 1), np.float32)
        for _ in range(epochs if num_learners else 0):
            state = _train_epoch(examples, state, optimizer, bits)
        return cls(optimizer.weights(state))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        return cls(np.load(io.BytesIO(files.read_bytes(spark, path))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new ``.npy`` file."""
        np.save(buffer := io.BytesIO(), self.weights)
        files.write_bytes(spark, path, buffer.getvalue())

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts with no words are scored by the intercept alone."""
        features = Features.of(texts, bits=(len(self.weights) - 1).bit_length() - 1)
        row_ids = np.arange(len(texts)).repeat(np.diff(features.bounds))
        margins = (
            np.bincount(
                row_ids, self.weights[features.columns] * features.values, len(texts)
            )
            + self.weights[-1]
        )
        return np.fromiter(map(_logistic, margins.tolist()), float, len(texts))

    def score_column(
        self, spark: SparkSession, text_col: str | Column = "text"
    ) -> Column:
        """Return a column that applies ``scores`` to ``text_col``. The fixed-size weight vector is broadcast."""
        limit_arrow_batch_size(spark)
        weights_bc = spark.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            model = QualityModel(weights_bc.value)
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [np.zeros(0), *(model.scores(chunk["text"]) for chunk in chunks)]
                )
            )

        return quality_score(text_col)

    def accepted(
        self, docs: DataFrame, min_score: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to the rows whose ``text`` scores at least ``min_score``, leaving the columns unchanged."""
        return docs.where(self.score_column(docs.sparkSession) >= min_score)


def _prepare_examples(
    docs: DataFrame, labels: DataFrame, most_examples: int
) -> tuple[DataFrame, int]:
    """Return materialized (text, label) rows with one partition per learner, and the number of learners."""
    valid = (
        labels.where(F.col("label").isin(0, 1))
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
    )
    hashed = valid.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
        "draw", F.xxhash64("doc_id", "label")
    )
    sampled, count = materialize_with_total(
        hashed.orderBy("draw").limit(most_examples), F.lit(1)
    )
    num_learners = min(ceil(count / _EXAMPLES_PER_LEARNER), _MAX_LEARNERS)
    examples = docs.select("doc_id", "text").join(
        broadcast_if_few_rows(sampled, count), "doc_id"
    )
    partitioned = examples.repartitionById(
        max(num_learners, 1), F.hash("draw")
    ).sortWithinPartitions("draw", "text")
    return materialize(partitioned.select("text", "label")), num_learners


def _train_epoch(
    examples: DataFrame, state: np.ndarray, optimizer: Ftrl, bits: int
) -> np.ndarray:
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = state_bc.value.copy()
        for chunk in chunks:
            optimizer.learn(
                local_state,
                Features.of(chunk["text"], bits),
                chunk["label"].to_pylist(),
            )
        yield pa.record_batch({"state": [local_state.tobytes()]})

    states = map_texts(examples, train_partition, "state binary").toArrow()["state"]
    state_bc.unpersist()
    return np.mean(
        [np.frombuffer(blob.as_buffer(), state.dtype) for blob in states], axis=0
    ).reshape(state.shape)


def _hash_word_shapes(words: Words, is_first: np.ndarray) -> np.ndarray:
    char_classes = np.minimum(np.arange(256, dtype=np.uint64), 128)
    char_classes[128:] = ord("a")
    for alphabet in (ascii_lowercase, ascii_uppercase, digits):
        char_classes[list(alphabet.encode())] = ord(alphabet[0])
    shapes = ((words.hashes == np.roll(words.hashes, 1)) & ~is_first).astype(np.uint64)
    for positions in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes <<= 8
        shapes |= char_classes.take(words.content.take(positions))
    return mix64(shapes)


def _logistic(margin: float) -> float:
    return (1 + tanh(margin / 2)) / 2
