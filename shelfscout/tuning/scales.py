"""Fit per-dimension scale factors directly on the cosine loss using damped Gauss-Newton steps.

The factors are optimised in log space, so they cannot become negative. This is a far smaller
model than an encoder: it can downweight or upweight existing dimensions, but cannot add information.
"""

from __future__ import annotations

from typing import TypedDict

import numpy as np

from shelfscout.matrices import row_dots
from shelfscout.operators.blocks import Block, Blocks
from shelfscout.operators.pairs import JudgedPairs
from shelfscout.sources.ledger import CommitLog
from shelfscout.tuning.least_squares import NormalEquations, iter_normalized_pairs

INITIAL_DAMPING = 0.1

# Minimum predicted relative loss reduction for a step to justify a pass over the data.
MIN_IMPROVEMENT = 1e-4


class Step(TypedDict):
    factors: list[float]
    loss: float
    damping: float


def fit_scales(
    pairs: JudgedPairs, width: int, num_steps: int, commit_log: CommitLog | None = None
) -> list[Step]:
    """Return the factors and loss at each step from 0 to ``num_steps``. The loss never increases.

    If ``commit_log`` is given, each step is saved to it and fitting resumes from the last saved step.
    """
    history: list[Step] = commit_log.read_all() if commit_log else []
    if len(history) > num_steps:
        return history[: num_steps + 1]
    factors = np.array(history[-1]["factors"]) if history else np.ones(width)
    damping = history[-1]["damping"] if history else INITIAL_DAMPING
    blocks = pairs.stored_vectors(width)
    equations = _linearise_residuals(blocks, factors)
    while len(history) <= num_steps:
        if history:
            factors, equations, damping = _try_damped_step(
                blocks, factors, equations, damping
            )
        history.append(
            Step(
                factors=factors.tolist(),
                loss=equations.mean_squared_error(),
                damping=damping,
            )
        )
        if commit_log:
            commit_log.append(history[-1], after=len(history) - 1)
    return history


def _try_damped_step(
    blocks: Blocks, factors: np.ndarray, equations: NormalEquations, damping: float
) -> tuple[np.ndarray, NormalEquations, float]:
    """Try one step. Accept it and reduce damping if the loss decreases; otherwise reject it and increase damping."""
    loss = equations.mean_squared_error()
    step = equations.solve(damping * equations.mean_squared_feature)
    if loss - equations.mean_squared_error(step) <= MIN_IMPROVEMENT * loss:
        return factors, equations, damping
    candidate_factors = factors * np.exp(step.clip(-1, 1))
    candidate_equations = _linearise_residuals(blocks, candidate_factors)
    if candidate_equations.mean_squared_error() < loss:
        return candidate_factors, candidate_equations, damping / 2
    return factors, equations, damping * 10


def _linearise_residuals(blocks: Blocks, factors: np.ndarray) -> NormalEquations:
    """Build normal equations that regress the residuals on the cosine's Jacobian with respect to the log factors."""
    shape = (len(factors) + 2, len(factors) + 2)

    def compute_block_sums(block: Block) -> np.ndarray:
        sums = np.zeros(shape)
        for chunk, queries, products in iter_normalized_pairs(block, factors):
            cosines = row_dots(queries, products)
            jacobian = 2 * queries * products - cosines[:, None] * (
                queries**2 + products**2
            )
            sums += NormalEquations.sums_of(
                jacobian, block["scores"][chunk] - cosines, block["weights"][chunk]
            )
        return sums

    return NormalEquations(blocks.sum(compute_block_sums, shape))
