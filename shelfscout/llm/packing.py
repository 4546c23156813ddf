"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscout.bounded import create_local_dataframe
from shelfscout.llm.arrays import binary_column, spans
from shelfscout.llm.packing_plan import Pattern, plan_packing
from shelfscout.llm.tokens import CHUNK_BYTES, TextEncoder, Vocabulary
from shelfscout.llm.words import map_texts
from shelfscout.operators.ordering import running_total, hash_slice_id
from shelfscout.workspace import materialize

SEQUENCE_TOKENS = 2048

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each full ``text``, including the end token, and split it into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece (0-based), start (token offset in the document), length and ids (32-bit little-endian).
    Every piece of a document except the first is full. Null text is treated as empty and yields one single-token piece.
    Each row is a separate document, even if its doc_id is null or duplicated. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(vocabulary)
            ids, bounds = encoder.encode(batch["text"])
            piece_counts = -(-np.diff(bounds) // capacity)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = spans(0, piece_counts)
            ends = (
                bounds[row_idx + 1] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            offsets = np.append(0, ends)
            columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
            }
            columns |= {
                "start": offsets[:-1] - bounds[row_idx],
                "length": np.diff(offsets),
                "ids": binary_column(ids, offsets),
            }
            yield pa.record_batch(columns)

    docs = docs.select("doc_id", "text")
    schema = f"doc_id {docs.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return map_texts(docs, tokenize_batches, schema, CHUNK_BYTES)


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a 0-based ``sequence_id`` and an ``offset`` in it, with no gaps.

    Provably optimal sets are fixed first, and the rest is packed by best-fit decreasing; see ``packing_plan``. One
    global plan is computed from the histogram of piece lengths. Pieces of equal length are assigned to its slots in
    hash order, so the result does not depend on the partitioning.

    Duplicate rows are all packed. Existing sequence_id and offset columns are replaced, and others are preserved. Empty
    input gives empty output. Raises ValueError if a length is null or outside the range 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    df = materialize(
        pieces.select(F.col("length").cast("bigint"), F.struct("*").alias("piece"))
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        df.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}."
            )
        counts[length] = count
    hashed = df.withColumn("draw", F.xxhash64(*_hashable_fields(pieces.schema)))
    sliced = hashed.withColumn("slice", hash_slice_id(hashed, "draw"))
    ranked = running_total(sliced, ["draw"], F.lit(1), "rank", ["length"])
    slots = F.broadcast(_build_slot_table(pieces.sparkSession, plan_packing(counts)))
    return (
        ranked.join(slots, "length")
        .where("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: sequence_id, ids, and the pieces' doc_ids and offsets."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _hashable_fields(schema: StructType) -> list:
    """Return the fields of ``piece``, casting any that contain a map to string because Spark cannot hash maps."""
    fields = [
        (F.col("piece")[field.name], field.dataType.simpleString()) for field in schema
    ]
    return [
        column.cast("string") if "map<" in dtype else column for column, dtype in fields
    ]


def _build_slot_table(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Map each length's rank ranges to slots, one row per run. Each length adds at most a few patterns to a plan."""
    slots, assigned, sequence_id = [], Counter(), 0
    for runs, num_sequences in patterns:
        offset = 0
        for length, count in runs:
            slots.append(
                (
                    length,
                    assigned[length] + 1,
                    assigned[length] + count * num_sequences,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences
    schema = ", ".join(f"{name} bigint" for name in _SLOT_COLUMNS)
    return create_local_dataframe(spark, schema, dict(zip(_SLOT_COLUMNS, zip(*slots))))
