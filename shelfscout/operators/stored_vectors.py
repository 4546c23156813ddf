"""Product vectors materialized as blocks in shared storage, for index builds that scan them repeatedly."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscout.matrices import to_matrix, to_vectors, to_matrix_or_zeros
from shelfscout.operators.blocks import Block, Blocks, StoredBlocks


@dataclass(frozen=True)
class StoredVectors:
    """Searchable product vectors: embeddings that have ``width`` finite elements and are not all zero."""

    blocks: StoredBlocks
    width: int
    embedding_type: str

    @classmethod
    def of(cls, products: DataFrame, width: int) -> StoredVectors:
        """Materialize the valid (product_id, embedding) rows, preserving their floating-point precision."""
        embedding_type = dict(products.dtypes)["embedding"]
        dtype = np.float32 if embedding_type == "array<float>" else np.float64

        def pack(batch: pa.RecordBatch) -> Iterator[Block]:
            vectors = to_matrix_or_zeros(batch["embedding"], width)
            is_valid = vectors.any(axis=1)
            if is_valid.any():
                yield {
                    "ids": np.asarray(batch["product_id"])[is_valid],
                    "vectors": vectors[is_valid].astype(dtype),
                }

        blocks = Blocks(products.select("product_id", "embedding"), pack).stored(
            "ids", rebalance=True
        )
        return cls(blocks, width, embedding_type)

    def __len__(self) -> int:
        return self.blocks.rows

    def sum(
        self, statistic: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Compute ``statistic`` for each block of vectors and sum the results."""
        return self.blocks.sum(
            lambda block: statistic(block["vectors"].astype(np.float64)), shape
        )

    def rows(self) -> DataFrame:
        """Return the vectors as (product_id, embedding) rows."""
        return self.select(
            lambda vectors: {"embedding": to_vectors(vectors)},
            f"embedding {self.embedding_type}",
        )

    def select(
        self, compute: Callable[[np.ndarray], Mapping], schema: str
    ) -> DataFrame:
        """Return product_id and the ``schema`` columns produced by applying ``compute`` to each block's vectors."""

        def select_from_block(block: Block) -> pa.RecordBatch:
            return pa.record_batch(
                {"product_id": block["ids"], **compute(block["vectors"])}
            )

        return self.blocks.map(select_from_block, f"product_id bigint, {schema}")

    def lowest(
        self, count: int, cost_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return up to ``count`` distinct lowest-cost vectors. Each task emits its local best, deduplicated by cost."""
        width = self.width

        def select_local_best(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            best, costs = np.zeros((0, width)), np.zeros(0)
            for vectors in (block["vectors"].astype(np.float64) for block in blocks):
                costs, first_indices = np.unique(
                    np.append(costs, cost_fn(vectors)), return_index=True
                )
                best = np.vstack([best, vectors])[first_indices[:count]]
                costs = costs[:count]
            yield pa.record_batch({"embedding": to_vectors(best), "cost": costs})

        candidates = self.blocks.map_tasks(
            select_local_best, "embedding array<double>, cost double"
        ).distinct()
        return to_matrix(
            candidates.orderBy("cost", "embedding").limit(count).toArrow()["embedding"],
            width,
        )
