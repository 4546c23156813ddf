"""Cosine similarity loss and a quasi-Newton (L-BFGS) optimiser that needs few passes over the data."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from shelfscout.matrices import SparseMatrix, pair_dots, row_dots, row_norms
from shelfscout.operators.blocks import Block, Blocks

logger = logging.getLogger(__name__)

# The first step aims to reduce the loss by this fraction; later steps use the estimated curvature.
INITIAL_LOSS_REDUCTION = 0.25
BACKTRACK_FACTOR = 0.3
LBFGS_HISTORY_SIZE = 10

MAX_STEPS = 100
TOLERANCE = 0.002

BlockLoss = Callable[[Block, np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class StoppingCriteria:
    """Stops optimisation after ``most_steps`` steps, or earlier on convergence.

    Convergence means the mean improvement over the last ``patience`` steps is below ``tolerance`` * initial loss.
    """

    most_steps: int = MAX_STEPS
    tolerance: float = TOLERANCE
    patience: int = 3

    def is_due(self, losses: Sequence[float]) -> bool:
        """Return whether to stop. ``losses`` holds the initial loss, then the best loss so far after each step."""
        if len(losses) <= min(self.patience, self.most_steps):
            return False
        recent = losses[-self.patience - 1 :]
        return (
            len(losses) > self.most_steps
            or recent[0] - recent[-1] < self.patience * self.tolerance * losses[0]
        )


def cosine_loss(
    queries: np.ndarray, products: np.ndarray, block: Block
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted sum of (cosine - score)^2 and its gradients with respect to ``queries`` and ``products``."""
    query_norms = row_norms(queries)
    product_norms = row_norms(products)
    queries = queries / query_norms
    products = products / product_norms
    query_rows = block["query_rows"]
    product_rows = block["product_rows"]
    errors = pair_dots(queries, products, query_rows, product_rows) - block["scores"]
    cosine_grads = SparseMatrix(
        query_rows,
        product_rows,
        2 * block["weights"] * errors,
        (len(queries), len(products)),
    )
    query_grads = _project_to_tangent(cosine_grads @ products, queries) / query_norms
    product_grads = (
        _project_to_tangent(cosine_grads.transposed() @ queries, products)
        / product_norms
    )
    return block["weights"] @ errors**2, query_grads, product_grads


def minimise(
    blocks: Blocks,
    loss_fn: BlockLoss,
    initial_params: np.ndarray,
    stopping: StoppingCriteria,
    preconditioner: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Minimise the loss with L-BFGS (Liu and Nocedal, 1989), using one pass over ``blocks`` per step.

    ``loss_fn`` returns a block's total loss and its gradient. ``preconditioner`` scales the gradient per
    parameter. A step that does not reduce the loss is rejected and retried with a smaller step size.
    """
    params, (loss, gradient) = initial_params, _mean_loss_and_gradient(
        blocks, loss_fn, initial_params
    )
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    step_size = 1.0
    losses = [loss]
    while gradient.any() and not stopping.is_due(losses):
        step = step_size * _lbfgs_direction(loss, gradient, history, preconditioner)
        new_loss, new_gradient = _mean_loss_and_gradient(blocks, loss_fn, params + step)
        logger.info("Step %d: loss %.6f, after %.6f", len(losses), new_loss, loss)
        if new_loss < loss:
            if np.vdot(step, new_gradient - gradient) > 0:
                history.append((step, new_gradient - gradient))
            params = params + step
            loss = new_loss
            gradient = new_gradient
            step_size = 1.0
        else:
            step_size *= BACKTRACK_FACTOR
        losses.append(loss)
    return params


def _project_to_tangent(gradients: np.ndarray, unit_vectors: np.ndarray) -> np.ndarray:
    """Remove each gradient's radial component, since cosine similarity is invariant to vector length."""
    return gradients - unit_vectors * row_dots(gradients, unit_vectors)[:, None]


def _mean_loss_and_gradient(
    blocks: Blocks, loss_fn: BlockLoss, params: np.ndarray
) -> tuple[float, np.ndarray]:
    broadcast_params = blocks.frame.sparkSession.sparkContext.broadcast(params)

    def compute_block_totals(block: Block) -> np.ndarray:
        loss, gradient = loss_fn(block, broadcast_params.value)
        return np.concatenate([[block["weights"].sum(), loss], gradient.ravel()])

    totals = blocks.sum(compute_block_totals, (params.size + 2,))
    broadcast_params.unpersist()
    means = totals / max(totals[0], 1)
    return means[1], means[2:].reshape(params.shape)


def _lbfgs_direction(
    loss: float,
    gradient: np.ndarray,
    history: Sequence,
    preconditioner: np.ndarray | float,
) -> np.ndarray:
    if not history:
        return (
            -preconditioner
            * gradient
            * INITIAL_LOSS_REDUCTION
            * loss
            / np.vdot(preconditioner * gradient, gradient)
        )
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = (
        direction
        * preconditioner
        * np.vdot(step, grad_diff)
        / np.vdot(preconditioner * grad_diff, grad_diff)
    )
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        )
    return direction
