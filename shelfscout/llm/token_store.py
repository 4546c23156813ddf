"""Stores a corpus as raw token ids, with an index for constant-time document lookup by key.

    <folder>/ids/<shard>.bin        raw little-endian token ids; shards in file name order are sorted by key
    <folder>/index/<bucket>.arrow   a minimal perfect hash of the bucket's keys, and for each slot the key's
                                    fingerprint and the location of its token ids
    <folder>/store.json             the token id dtype and the file counts; written last

The index does not store keys. A 64-bit fingerprint distinguishes a stored key from others that hash to the same slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import md5
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscout.bounded import broadcast_if_few_rows
from shelfscout.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    bytes_and_offsets,
    run_bounds,
)
from shelfscout.llm.parcels import bucket_count, for_each_bucket
from shelfscout.llm.perfect_hash import PerfectHash
from shelfscout.llm.shard_files import (
    map_arrays,
    resolve_empty_folder,
    open_file,
    published,
    write_arrays,
)
from shelfscout.llm.tokens import ID_TYPE, CHUNK_BYTES, TextEncoder, Vocabulary
from shelfscout.llm.words import corpus_size, map_texts
from shelfscout.matrices import rows_by_value
from shelfscout.operators.unique import deduplicate_by_key
from shelfscout.sources import files
from shelfscout.workspace import materialize

_LOCATION_DTYPES = {
    "shard": np.int32,
    "offset": np.int64,
    "n_tokens": np.int64,
    "start": np.int64,
}
_LOCATION_SCHEMA = "shard int, offset bigint, n_tokens bigint, start bigint"
_IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A token store backed by the files in ``folder``. Keys are integers or strings."""

    folder: str
    id_type: str
    shards: int
    buckets: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        folder: str | None = None,
        shard_text_bytes: int = 128 << 20,
        bucket_keys: int = 500_000,
    ) -> TokenStore:
        """Tokenize the full ``text`` of each ``doc_id``, append the end-of-text id and write to a new folder.

        Token ids take two bytes if the vocabulary fits, otherwise four. Null text is treated as empty, so it produces
        one id. Rows with a null doc_id cannot be looked up and are dropped. Duplicate doc_ids keep the text that sorts
        first. Other columns are ignored, and empty input produces an empty store.
        """
        spark = docs.sparkSession
        docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id")
        n_rows, n_bytes = corpus_size(docs)
        id_type = "<u2" if vocabulary.largest_id < 1 << 16 else "<u4"
        shards = bucket_count(spark, n_bytes, shard_text_bytes)
        buckets = bucket_count(spark, n_rows, bucket_keys)
        store = cls(resolve_empty_folder(spark, folder), id_type, shards, buckets)
        sorted_docs = docs.repartitionByRange(shards, "doc_id").sortWithinPartitions(
            "doc_id"
        )
        schema = f"doc_id {_key_type(docs)}, shard int, offset bigint, n_tokens bigint"
        locations = materialize(
            map_texts(
                sorted_docs,
                partial(store._write_shard, vocabulary),
                schema,
                CHUNK_BYTES,
            )
        )
        n_docs, n_tokens = store._write_index(_with_start_offsets(locations, shards))
        metadata = {
            "id_type": id_type,
            "shards": shards,
            "buckets": buckets,
            "documents": n_docs,
            "tokens": n_tokens,
        }
        files.write_json(spark, f"{store.folder}/store.json", metadata)
        return store

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """Open an existing store. Raises FileNotFoundError if its write did not complete."""
        metadata = files.read_json(spark, f"{folder}/store.json")
        return cls(
            files.qualify_path(spark, folder),
            metadata["id_type"],
            metadata["shards"],
            metadata["buckets"],
        )

    def get(self, key: int | str) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Does not need Spark, so a training process can call it."""
        digest = np.frombuffer(
            md5(str(key).encode(), usedforsecurity=False).digest(), "<u8"
        )
        is_stored, location = self._look_up(
            int.from_bytes(digest.tobytes()[:4]) % self.buckets, digest[None]
        )
        if not is_stored[0]:
            return None
        with open_file(self._shard_address(location["shard"][0])) as shard_file:
            return self._read_ids(shard_file, location["offset"], location["n_tokens"])

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return the location of each distinct stored ``doc_id`` in ``keys``, reading only the index.

        Each row has shard, offset (in tokens, within the shard), n_tokens and start (in tokens, within the corpus).
        """

        def look_up_bucket(bucket: int, queries: pa.Table) -> Iterator[pa.RecordBatch]:
            is_stored, locations = self._look_up(bucket, _digests(queries))
            yield pa.record_batch(
                {
                    "doc_id": queries["doc_id"].combine_chunks().filter(is_stored),
                    **locations,
                }
            )

        queries = self._with_buckets(keys.select("doc_id").dropna().distinct())
        return for_each_bucket(
            queries,
            self.buckets,
            look_up_bucket,
            f"doc_id {_key_type(keys)}, {_LOCATION_SCHEMA}",
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the ``locate`` rows with each document's ``ids`` from its shard, as little-endian 32-bit integers."""
        locations = (
            self.locate(keys)
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("shard", "offset")
        )
        return locations.mapInArrow(
            self._with_ids, f"doc_id {_key_type(keys)}, {_LOCATION_SCHEMA}, ids binary"
        )

    def _write_shard(
        self, vocabulary: Vocabulary, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        encoder = TextEncoder(vocabulary)
        tokens_written = 0
        with published(self._shard_address(shard)) as stream:
            for docs in chain([first_chunk], chunks):
                ids, offsets = encoder.encode(docs["text"])
                stream.write(ids.astype(self.id_type))
                locations = {
                    "shard": np.full(len(docs), shard, np.int32),
                    "offset": tokens_written + offsets[:-1],
                }
                yield pa.record_batch(
                    {
                        "doc_id": docs["doc_id"],
                        **locations,
                        "n_tokens": np.diff(offsets),
                    }
                )
                tokens_written += len(ids)

    def _write_index(self, locations: DataFrame) -> tuple[int, int]:
        """Write an index file for every bucket, including empty ones. Return the total document and token counts."""

        def write_bucket(bucket: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
            rows = rows.drop_null()
            digests = _digests(rows)
            hash_fn = PerfectHash.build(digests)
            order = np.argsort(hash_fn.numbers(digests))
            columns = {
                name: np.asarray(rows[name], dtype)[order]
                for name, dtype in _LOCATION_DTYPES.items()
            }
            write_arrays(
                self._index_address(bucket),
                asdict(hash_fn) | columns | {"fingerprint": digests[order, 1]},
            )
            yield pa.record_batch(
                {"documents": [len(rows)], "tokens": [columns["n_tokens"].sum()]}
            )

        all_buckets = locations.sparkSession.range(self.buckets).selectExpr(
            "int(id) AS bucket"
        )
        rows = (
            self._with_buckets(locations)
            .drop("doc_id")
            .unionByName(all_buckets, allowMissingColumns=True)
        )
        bucket_stats = for_each_bucket(
            rows, self.buckets, write_bucket, "documents bigint, tokens bigint"
        )
        return tuple(bucket_stats.agg(F.sum("documents"), F.sum("tokens")).first())

    def _with_buckets(self, df: DataFrame) -> DataFrame:
        digest = F.md5(F.col("doc_id").cast("string"))
        bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % self.buckets
        return df.withColumns({"digest": F.unhex(digest), "bucket": bucket.cast("int")})

    def _look_up(
        self, bucket: int, digests: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        index = map_arrays(self._index_address(bucket))
        slots = PerfectHash(
            index["level_sizes"], index["bits"], index["ranks"]
        ).numbers(digests)
        is_stored = slots >= 0
        is_stored[is_stored] = (
            index["fingerprint"][slots[is_stored]] == digests[is_stored, 1]
        )
        return is_stored, {
            name: index[name][slots[is_stored]] for name in _LOCATION_DTYPES
        }

    def _with_ids(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.asarray(batch["offset"])
            lengths = np.asarray(batch["n_tokens"])
            for shard, rows in rows_by_value(np.asarray(batch["shard"])):
                with open_file(self._shard_address(shard)) as shard_file:
                    for start, end in pairwise(
                        run_bounds(
                            lengths_to_offsets(lengths[rows])[:-1] // _IDS_PER_READ
                        )
                    ):
                        chunk = rows[start:end]
                        ids = self._read_ids(shard_file, offsets[chunk], lengths[chunk])
                        yield batch.take(chunk).append_column(
                            "ids",
                            binary_column(ids, lengths_to_offsets(lengths[chunk])),
                        )

    def _read_ids(
        self, shard_file: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read the token ids of the given documents from a shard, coalescing adjacent ranges into a single read."""
        itemsize = np.dtype(self.id_type).itemsize
        output_offsets = lengths_to_offsets(lengths)
        buffers = [
            shard_file.read_at(
                itemsize * (output_offsets[end] - output_offsets[start]),
                itemsize * offsets[start],
            )
            for start, end in pairwise(run_bounds(offsets - output_offsets[:-1]))
        ]
        return np.frombuffer(
            b"".join(buffers), self.id_type, output_offsets[-1]
        ).astype(ID_TYPE)

    def _shard_address(self, shard: int) -> str:
        return f"{self.folder}/ids/{shard:08d}.bin"

    def _index_address(self, bucket: int) -> str:
        return f"{self.folder}/index/{bucket:08d}.arrow"


def _with_start_offsets(locations: DataFrame, shards: int) -> DataFrame:
    sizes = locations.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    starts = sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("start"),
    )
    return locations.join(broadcast_if_few_rows(starts, shards), "shard").withColumn(
        "start", F.expr("start + offset")
    )


def _digests(table: pa.Table) -> np.ndarray:
    return (
        bytes_and_offsets(table["digest"].combine_chunks())[0]
        .view("<u8")
        .reshape(-1, 2)
    )


def _key_type(df: DataFrame) -> str:
    return df.select("doc_id").dtypes[0][1]
