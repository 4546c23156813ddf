"""Splits texts into words and hashes them to 64 bits, using vectorized operations on Arrow buffers.

A word is a run of characters other than ASCII whitespace. Case folding applies only to A-Z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    bytes_and_offsets,
    run_bounds,
    mix64,
    spans,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Used to estimate shuffle sizes before word counts are known. A word plus its separator takes at least two bytes.
TYPICAL_WORD_BYTES = 6

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

# Words up to this length use vectorized hashing, eight bytes at a time. The few longer ones are hashed individually.
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text_col: str | Column) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the row count and the total size of ``text`` in bytes, counting one terminator byte per row."""
    n_rows, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return n_rows, n_rows + (n_bytes or 0)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several off-heap copies of a text batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_texts(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator],
    schema: str,
    size: int = 1 << 20,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, split into chunks by ``iter_text_chunks``."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.mapInArrow(
        lambda batches: func(iter_text_chunks(batches, size)), schema
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield rows in chunks of about ``size`` bytes of ``text`` to bound task memory. Texts are never split."""
    for batch in batches:
        starts = lengths_to_offsets(
            np.asarray(pc.binary_length(batch["text"]).fill_null(0))
        )[:-1]
        for start, end in pairwise(run_bounds(starts // size)):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order. ``starts`` and ``ends`` are byte offsets into ``content``."""

    hashes: np.ndarray
    counts: np.ndarray
    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        content, offsets = bytes_and_offsets(texts)
        in_word = (content != ord(" ")) & (content - ord("\t") > ord("\r") - ord("\t"))
        after_word = np.append(False, in_word)
        before_word = np.append(in_word, False)
        is_inside = after_word & before_word
        is_inside[offsets] = False
        starts = np.flatnonzero(before_word ^ is_inside)
        ends = np.flatnonzero(after_word ^ is_inside)
        counts = np.diff(np.searchsorted(starts, offsets))
        return cls(
            _hash_words(_lower_case(content), starts, ends - starts),
            counts,
            content,
            starts,
            ends,
        )

    def padded(
        self, left_pad: int, right_pad: int, fill_value: np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes with each text padded by ``fill_value``, and the offset of each text's first word."""
        offsets = lengths_to_offsets(self.counts + left_pad + right_pad)
        padded = np.full(offsets[-1], fill_value)
        padded[spans(offsets[:-1] + left_pad, self.counts)] = self.hashes
        return padded, offsets[:-1] + left_pad


def _lower_case(content: np.ndarray) -> np.ndarray:
    return content + (content - ord("A") < 26) * np.uint8(ord("a") - ord("A"))


def _hash_words(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    uint64_view = np.ndarray(
        len(content) + 1, "<u8", np.append(content, np.zeros(8, np.uint8)), strides=(1,)
    )

    def read_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")

    hashes = mix64(
        read_blocks(starts, lengths) ^ (lengths.view(np.uint64) * GOLDEN_GAMMA)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = mix64(
            hashes[pending]
            ^ read_blocks(starts[pending] + offset, lengths[pending] - offset)
        )
        pending = pending[lengths[pending] > offset + 8]
    for i in pending:
        digest = blake2b(
            content[starts[i] : starts[i] + lengths[i]], digest_size=8
        ).digest()
        hashes[i] = int.from_bytes(digest)
    return hashes
