"""The result of tuning an encoder: the tuned encoder and before/after metrics on its training pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscout.encoders import Encoder
from shelfscout.functions.moments import Moments
from shelfscout.matrices import pair_dots, unit_rows
from shelfscout.operators.blocks import SMALL_BATCH_CONF, Block, Blocks
from shelfscout.operators.evaluation import agreement_by_variant
from shelfscout.operators.pairs import JudgedPairs, PairBatch
from shelfscout.sources.index import BASE, TUNED
from shelfscout.workspace import materialize, session_settings

# Returns the query vectors and product vectors of a block.
PairVectorsFn = Callable[[Block], Sequence[np.ndarray]]


@dataclass(frozen=True)
class TuningResult:
    """The tuned ``encoder``, its stored training ``pairs``, and accessors for their vectors before and after tuning."""

    encoder: Encoder
    pairs: Blocks
    before: PairVectorsFn
    after: PairVectorsFn

    @classmethod
    def by_encoding(
        cls, text_pairs: JudgedPairs, base: Encoder, tuned: Encoder
    ) -> TuningResult:
        """Build a result by encoding the texts with both encoders, for tuning runs that did not retain pair vectors."""
        encoded_pairs = (
            text_pairs.encoded(base, BASE).encoded(tuned, TUNED).without_texts()
        )
        width = base.width

        def build_blocks(batch: PairBatch) -> list[Block]:
            return [
                batch.grades()
                | {variant: batch.vectors(width, variant) for variant in (BASE, TUNED)}
            ]

        return cls(
            tuned,
            encoded_pairs.blocks(build_blocks),
            itemgetter(BASE),
            itemgetter(TUNED),
        )

    def figures(self) -> DataFrame:
        """Return the metrics (pairs, cos_sim, corr_coef, loss) for the base and the tuned ``variant``."""
        variants = {BASE: self.before, TUNED: self.after}

        def compute_cosines(block: Block) -> pa.RecordBatch:
            indices = block["query_rows"], block["product_rows"]
            cosines = {
                name: pair_dots(*map(unit_rows, get_vectors(block)), *indices)
                for name, get_vectors in variants.items()
            }
            return pa.record_batch(
                {
                    "score": block["scores"],
                    "weight": block["weights"].astype(np.int64),
                    **cosines,
                }
            )

        cosines_df = self.pairs.map(
            compute_cosines,
            f"score double, weight bigint, {BASE} double, {TUNED} double",
        )
        with session_settings(cosines_df.sparkSession, SMALL_BATCH_CONF):
            return materialize(
                agreement_by_variant(
                    cosines_df,
                    {name: Moments(name, weight="weight") for name in variants},
                )
            )
