"""Fit per-dimension weights so that the weighted dot product of unit vectors approximates the relevance scores.

The normal equations are aggregated in a single pass. All fits and errors are then computed from them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.bounded import create_local_dataframe
from shelfscout.functions.text import md5_bucket
from shelfscout.matrices import (
    CACHE_BLOCK_ELEMENTS,
    chunk_slices,
    rows_by_value,
    unit_rows,
)
from shelfscout.operators.blocks import Block
from shelfscout.operators.pairs import JudgedPairs, PairBatch


@dataclass(frozen=True)
class NormalEquations:
    """Sufficient statistics for least squares, stored as the weighted Gram matrix of (features, target, 1)."""

    sums: np.ndarray

    @staticmethod
    def sums_of(
        features: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        augmented = np.column_stack([features, targets, np.ones(len(targets))])
        augmented *= np.sqrt(weights)[:, None]
        return augmented.T @ augmented

    @property
    def rows(self) -> int:
        return round(self.sums[-1, -1])

    @property
    def mean_squared_feature(self) -> float:
        return float(np.diag(self._means)[:-2].mean())

    def solve(self, penalty: float = 0.0) -> np.ndarray:
        """Return the coefficients that minimise mean squared error plus ``penalty`` times their squared L2 norm."""
        xtx = self._means[:-2, :-2]
        xty = self._means[:-2, -2]
        return np.linalg.lstsq(xtx + penalty * np.eye(len(xtx)), xty)[0]

    def mean_squared_error(self, coefficients: np.ndarray | float = 0.0) -> float:
        residual = np.append(
            np.broadcast_to(coefficients, len(self.sums) - 2), [-1.0, 0.0]
        )
        return max(float(residual @ self._means @ residual), 0.0)

    @property
    def _means(self) -> np.ndarray:
        return self.sums / max(self.rows, 1)


def iter_normalized_pairs(
    block: Block, factors: np.ndarray | float = 1.0
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (slice, query vectors, product vectors) per chunk of pairs, scaled by ``factors`` and L2-normalized."""
    queries = unit_rows(block["queries"] * factors)
    products = unit_rows(block["products"] * factors)
    for chunk in chunk_slices(
        len(block["scores"]), CACHE_BLOCK_ELEMENTS // queries.shape[1]
    ):
        yield chunk, queries.take(block["query_rows"][chunk], axis=0), products.take(
            block["product_rows"][chunk], axis=0
        )


def fit_dimension_weights(
    pairs: JudgedPairs, width: int, penalty: float = 0.0
) -> np.ndarray:
    """Fit least-squares weights to the judged vector ``pairs``. Return all ones if there is no training data."""
    equations = NormalEquations(_sums_by_fold(pairs, width, F.lit(0), 1)[0])
    return equations.solve(penalty) if equations.rows else np.ones(width)


def cross_validate(
    pairs: JudgedPairs, width: int, penalty_exponents: Sequence[int], num_folds: int
) -> DataFrame:
    """Return the train and test error for each query fold and each penalty ``10 ** exponent``."""
    sums = _sums_by_fold(pairs, width, md5_bucket("query_id", num_folds), num_folds)
    column_names = (
        "penalty_exponent",
        "fold",
        "test_pairs",
        "train_error",
        "test_error",
    )
    rows = []
    for fold in range(num_folds):
        test, train = NormalEquations(sums[fold]), NormalEquations(
            np.delete(sums, fold, axis=0).sum(axis=0)
        )
        if not (test.rows and train.rows):
            continue
        for exponent in penalty_exponents:
            weights = train.solve(10.0**exponent)
            rows.append(
                (
                    exponent,
                    fold,
                    test.rows,
                    *(split.mean_squared_error(weights) for split in (train, test)),
                )
            )
    schema = "penalty_exponent int, fold int, test_pairs bigint, train_error double, test_error double"
    return create_local_dataframe(
        pairs.queries.sparkSession, schema, dict(zip(column_names, zip(*rows)))
    )


def _sums_by_fold(
    pairs: JudgedPairs, width: int, fold_col: Column, num_folds: int
) -> np.ndarray:
    shape = (num_folds, width + 2, width + 2)

    def build_blocks(batch: PairBatch) -> Iterator[Block]:
        for fold, indices in rows_by_value(
            np.asarray(batch.queries["fold"])[batch.query_rows]
        ):
            yield batch.take(indices).vector_block(width) | {"fold": np.array(fold)}

    def compute_block_sums(block: Block) -> np.ndarray:
        sums = np.zeros(shape)
        scores = block["scores"]
        weights = block["weights"]
        for chunk, queries, products in iter_normalized_pairs(block):
            sums[block["fold"]] += NormalEquations.sums_of(
                queries * products, scores[chunk], weights[chunk]
            )
        return sums

    return (
        replace(pairs, queries=pairs.queries.withColumn("fold", fold_col))
        .blocks(build_blocks)
        .sum(compute_block_sums, shape)
    )
