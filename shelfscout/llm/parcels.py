"""Shuffle large numbers of small records as one compressed payload row per input chunk and bucket.

One Spark row per n-gram costs several times the space and time of the n-gram itself. Records are stored in matrices
of 64-bit values, with one row per field and one column per record. Reducers do not depend on how records are split
across payloads, so a retried task may safely batch its records differently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfscout.bounded import get_shuffle_partitions
from shelfscout.llm.arrays import lengths_to_offsets, run_bounds

PAYLOAD_SCHEMA = "bucket int, records int, content binary"

# A task needs about 200 bytes of memory for each record that it sorts.
BUCKET_RECORDS = 750_000

_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "records": pa.int32(), "content": pa.binary()}
)


def bucket_count(
    spark: SparkSession, size: float, max_per_bucket: int = BUCKET_RECORDS
) -> int:
    """Return the number of buckets needed for ``size``, scaled up by as much as 8x for cluster parallelism."""
    return max(
        1,
        ceil(size / max_per_bucket),
        min(get_shuffle_partitions(spark), ceil(8 * size / max_per_bucket)),
    )


def coalesce_chunks(
    chunks: Iterable[np.ndarray], least: int = BUCKET_RECORDS // 2
) -> Iterator[np.ndarray]:
    """Merge small record matrices into larger ones to amortize the per-row overhead of their payloads."""
    buffer, count = [], 0
    for records in chunks:
        buffer.append(records)
        count += records.shape[1]
        if count >= least:
            merged, buffer, count = np.hstack(buffer), [], 0
            yield merged
    if count:
        yield np.hstack(buffer)


def serialize_records(
    records: np.ndarray, buckets: np.ndarray, effort: int = 1
) -> pa.RecordBatch:
    """Serialize records into one payload per non-empty bucket. ``effort`` is the zstd compression level.

    Each field uses the smallest integer type that fits its maximum. The byte widths form the payload header.
    """
    fields = [
        np.ascontiguousarray(row, np.min_scalar_type(row.max(initial=0)))
        for row in records.view(np.uint64)
    ]
    if (buckets[1:] < buckets[:-1]).any():
        sort_idx = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max())), kind="stable"
        )
        fields, buckets = [field.take(sort_idx) for field in fields], buckets[sort_idx]
    bounds = run_bounds(buckets)
    codec = pa.Codec("zstd", effort)
    widths = bytes(field.itemsize for field in fields)
    uncompressed = (
        b"".join(field[start:end] for field in fields)
        for start, end in pairwise(bounds.tolist())
    )
    payloads = [widths + codec.compress(data, asbytes=True) for data in uncompressed]
    return pa.record_batch(
        [buckets[bounds[:-1]], np.diff(bounds), payloads], schema=_ARROW_SCHEMA
    )


def deserialize_records(
    payloads: pa.Table | pa.RecordBatch, num_fields: int, dtype: type = np.int64
) -> np.ndarray:
    """Deserialize all payloads into a single record matrix."""
    bounds = lengths_to_offsets(np.asarray(payloads["records"]))
    codec = pa.Codec("zstd")
    records = np.empty((num_fields, bounds[-1]), np.uint64)
    for (start, end), payload in zip(pairwise(bounds.tolist()), payloads["content"]):
        if count := end - start:
            content = payload.as_buffer()
            widths = content[:num_fields].to_pybytes()
            uncompressed = codec.decompress(content[num_fields:], sum(widths) * count)
            for field, width, offset in zip(
                records, widths, accumulate(widths, initial=0)
            ):
                field[start:end] = np.frombuffer(
                    uncompressed, f"u{width}", count, offset * count
                )
    return records.view(dtype)


def for_each_bucket(
    df: DataFrame,
    buckets: int,
    func: Callable[[int, pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``bucket`` and its rows. Buckets are distributed round-robin to balance the tasks."""

    def process_bucket(table: pa.Table) -> pa.Table:
        batches = list(func(table["bucket"][0].as_py(), table))
        return pa.Table.from_batches(batches) if batches else pa.table({})

    return (
        df.repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )
