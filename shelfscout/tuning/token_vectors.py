"""Fine-tune the token vectors of a text encoder on judged text pairs using the cosine loss."""

from __future__ import annotations

from functools import partial

import numpy as np

from shelfscout.bounded import create_local_dataframe
from shelfscout.encoders.token_vectors import TokenVectorEncoder
from shelfscout.matrices import to_vectors
from shelfscout.operators.pairs import JudgedPairs
from shelfscout.tuning.descent import StoppingCriteria, minimise
from shelfscout.tuning.outcome import TuningResult
from shelfscout.tuning.token_blocks import (
    DAMPING,
    block_loss,
    text_sums,
    build_token_block,
    compute_token_stats,
)
from shelfscout.tuning.token_table import tune_embedding_table


def tune_encoder(
    encoder: TokenVectorEncoder,
    text_pairs: JudgedPairs,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> TuningResult:
    """Train on all judged pairs until the ``stopping`` criteria are met.

    The new weights flag which tokens were ``seen`` in a pair; unseen tokens keep their vectors. A vocabulary
    that exceeds the broadcast budget is trained as a distributed table and is never collected.
    """
    if encoder.vocabulary is None:
        weights = tune_embedding_table(
            encoder.weights, encoder.width, text_pairs, stopping
        )
        return TuningResult.by_encoding(
            text_pairs, encoder, TokenVectorEncoder(weights, encoder.width)
        )
    tokens, vectors = encoder.vocabulary
    blocks = text_pairs.blocks(lambda batch: [build_token_block(batch, tokens)]).stored(
        "scores"
    )
    occurrences, curvature = blocks.sum(
        lambda block: compute_token_stats(block, vectors), (2, len(tokens))
    )
    preconditioner = 1 / (curvature + DAMPING * curvature.mean() + 1e-30)
    tuned_vectors = minimise(
        blocks, block_loss, vectors, stopping, preconditioner[:, None]
    ).astype(np.float32)
    columns = {
        "token": tokens,
        "seen": occurrences > 0,
        "vector": to_vectors(tuned_vectors),
    }
    weights = create_local_dataframe(
        encoder.weights.sparkSession,
        "token string, seen boolean, vector array<float>",
        columns,
    )
    before, after = (
        partial(text_sums, vectors=matrix.astype(np.float64))
        for matrix in (vectors, tuned_vectors)
    )
    return TuningResult(
        TokenVectorEncoder(weights, encoder.width), blocks, before, after
    )
