"""Convert judged text pairs to blocks of token counts and compute the cosine loss of token vectors on them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfscout.encoders.tokenizing import TokenOccurrences
from shelfscout.matrices import SparseMatrix, row_norms
from shelfscout.operators.blocks import Block
from shelfscout.operators.pairs import PairBatch
from shelfscout.tuning.descent import cosine_loss

# Fraction of the mean curvature bound added to each token's bound, to prevent oversized updates for rare tokens.
DAMPING = 0.1


def build_token_block(batch: PairBatch, vocabulary: pa.Array | None = None) -> Block:
    """Build a block of the pairs and the token counts of their texts, with queries before products.

    Token IDs index into ``vocabulary``. If it is omitted, the block stores its own, space-delimited, in ``spellings``.
    """
    occurrences = TokenOccurrences.in_texts(
        pa.concat_arrays([batch.queries["query"], batch.products["product_text"]])
    )
    counts = occurrences.counts(
        occurrences.distinct if vocabulary is None else vocabulary
    )
    entries = {"texts": counts.rows, "tokens": counts.columns, "counts": counts.values}
    block = {
        name: values.astype(np.min_scalar_type(values.max(initial=0)))
        for name, values in entries.items()
    }
    if vocabulary is None:
        block["spellings"] = np.frombuffer(
            " ".join(occurrences.distinct.to_pylist()).encode(), np.uint8
        )
    return (
        batch.grades()
        | block
        | {"sides": np.array([len(batch.queries), len(batch.products)])}
    )


def text_sums(block: Block, vectors: np.ndarray) -> list[np.ndarray]:
    """Sum the token vectors of each text and return [query sums, product sums]."""
    return np.split(
        _build_token_count_matrix(block, len(vectors)) @ vectors, block["sides"][:1]
    )


def block_loss(block: Block, vectors: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the block's total loss and its gradient. Single precision is sufficient for the descent direction."""
    loss, query_grad, product_grad = cosine_loss(
        *text_sums(block, vectors.astype(np.float32)), block
    )
    return loss, _build_token_count_matrix(
        block, len(vectors)
    ).transposed() @ np.concatenate([query_grad, product_grad])


def compute_token_stats(block: Block, vectors: np.ndarray) -> np.ndarray:
    """Return each token's occurrence count and a bound on the loss curvature, used to scale down its updates."""
    counts = _build_token_count_matrix(block, len(vectors))
    row_indices = (block["query_rows"], block["product_rows"])
    pair_counts = np.concatenate(
        [
            np.bincount(rows, block["weights"], size)
            for rows, size in zip(row_indices, block["sides"])
        ]
    )
    text_curvature = (
        pair_counts * counts.row_sums() / row_norms(counts @ vectors)[:, 0] ** 2
    )
    return (
        counts.transposed()
        @ np.column_stack([np.ones(len(pair_counts)), text_curvature])
    ).T


def _build_token_count_matrix(block: Block, vocab_size: int) -> SparseMatrix:
    return SparseMatrix(
        block["texts"],
        block["tokens"],
        block["counts"],
        (block["sides"].sum(), vocab_size),
    )
