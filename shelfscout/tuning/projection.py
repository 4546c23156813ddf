"""Fit a linear projection to fewer dimensions that aligns cosine similarity more closely with relevance scores."""

from __future__ import annotations

import numpy as np

from shelfscout.matrices import SparseMatrix, unit_rows
from shelfscout.operators.blocks import Block
from shelfscout.operators.pairs import JudgedPairs
from shelfscout.tuning.descent import StoppingCriteria, cosine_loss, minimise


def fit_projection_matrix(
    pairs: JudgedPairs, width: int, output_width: int, num_steps: int = 4
) -> np.ndarray:
    """Fit a (width, output_width) projection matrix shared by query and product vectors.

    It is initialised with the top eigenvectors of the symmetrised, relevance-weighted cross-product matrix, then
    refined for ``num_steps`` steps on the cosine loss. Too many steps would overfit the training queries.
    """
    blocks = pairs.stored_vectors(width)
    cross_product = blocks.sum(_weighted_cross_product, (width, width))
    top_eigenvectors = np.linalg.eigh(cross_product + cross_product.T).eigenvectors[
        :, ::-1
    ][:, :output_width]
    return minimise(
        blocks,
        projected_loss,
        top_eigenvectors,
        StoppingCriteria(num_steps, tolerance=0),
    )


def projected_loss(block: Block, matrix: np.ndarray) -> tuple[float, np.ndarray]:
    """Return a block's cosine loss and its gradient after projecting queries and products with ``matrix``."""
    loss, query_grad, product_grad = cosine_loss(
        block["queries"] @ matrix, block["products"] @ matrix, block
    )
    return loss, block["queries"].T @ query_grad + block["products"].T @ product_grad


def _weighted_cross_product(block: Block) -> np.ndarray:
    queries = block["queries"]
    products = block["products"]
    relevance = block["weights"] * block["scores"]
    relevance_matrix = SparseMatrix(
        block["query_rows"],
        block["product_rows"],
        relevance,
        (len(queries), len(products)),
    )
    return unit_rows(queries).T @ (relevance_matrix @ unit_rows(products))
