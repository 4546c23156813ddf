"""A logistic regression model that predicts a pair's relevance from its vectors, texts, classes and ratings.

It uses a few scalar signals plus one feature per dimension. The latter are recomputed on each pass from vectors that
a block stores once per query and product, because storing them per pair would take many times the space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.encoders.tokenizing import TokenOccurrences
from shelfscout.functions.grades import TRAIN, query_split
from shelfscout.matrices import element_rows, list_lengths, rows_by_value, to_lists
from shelfscout.operators.blocks import Block, Blocks
from shelfscout.operators.pairs import JudgedPairs, PairBatch
from shelfscout.tuning.least_squares import NormalEquations, iter_normalized_pairs

# The ridge penalty does not scale with the pair count, so it regularises small training sets and barely affects large ones.
L2_PENALTY = 2.0
FIT_ITERATIONS = 3

_TEXT_FIELDS = ("product_name", "product_description", "product_features")
_RATING_SIGNALS = {
    "unrated": "average_rating IS NULL",
    "rating": "least(greatest(nanvl(average_rating, 0), 0), 5)",
    "popularity": "log1p(least(greatest(nanvl(rating_count, 0), 0), 1e9))",
}
_PAIR_SIGNALS = (
    "intercept",
    "cosine",
    "squared_cosine",
    "blind",
    "same_class",
    "other_class",
    "query_length",
)
_SIGNALS = (*_PAIR_SIGNALS, *_TEXT_FIELDS, *_RATING_SIGNALS)


def predict_held_out(
    pairs: JudgedPairs, products: DataFrame, queries: DataFrame, width: int
) -> DataFrame:
    """Fit the model on the distinct ``pairs`` of training queries and score the pairs of held-out queries.

    Returns (query_id, product_id, judged_rows, mean_score, predicted), with predictions from 0 to 1.
    """
    enriched_pairs = replace(
        pairs,
        queries=_with_query_attributes(pairs.queries, queries),
        products=_with_product_attributes(pairs.products, products),
    )
    blocks = enriched_pairs.blocks(lambda batch: _blocks_by_split(batch, width)).stored(
        "scores"
    )
    coefficients = np.zeros(len(_SIGNALS) + width)
    for _ in range(FIT_ITERATIONS):
        coefficients = _newton_step(
            blocks.where(lambda block: block["trains"]), coefficients
        )

    def predict(block: Block) -> pa.RecordBatch:
        log_odds = np.concatenate(
            [
                np.einsum("ij,j->i", features, coefficients)
                for _, features in _iter_features(block)
            ]
        )
        return pa.record_batch(
            {
                "query_id": block["query_ids"][block["query_rows"]],
                "product_id": block["product_ids"][block["product_rows"]],
                "judged_rows": block["weights"].astype(np.int64),
                "mean_score": block["scores"],
                "predicted": _logistic(log_odds),
            }
        )

    schema = "query_id bigint, product_id bigint, judged_rows bigint, mean_score double, predicted double"
    return blocks.where(lambda block: not block["trains"]).map(predict, schema)


def _with_product_attributes(vectors: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join text, class and rating attributes, deduplicated to one listing per product."""
    listing = F.max(
        F.struct(*_TEXT_FIELDS, "product_class", "average_rating", "rating_count")
    )
    attributes_df = (
        products.groupBy("product_id")
        .agg(listing.alias("listing"))
        .select("product_id", "listing.*")
    )
    rating_cols = [
        F.expr(sql_expr).cast("double").alias(name)
        for name, sql_expr in _RATING_SIGNALS.items()
    ]
    return vectors.join(attributes_df, "product_id", "left").select(
        *vectors.columns, *_TEXT_FIELDS, "product_class", *rating_cols
    )


def _with_query_attributes(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    attributes_df = queries.groupBy("query_id").agg(
        *(F.min(name).alias(name) for name in ("query", "query_class"))
    )
    return vectors.join(attributes_df, "query_id", "left").withColumn(
        "trains", (query_split() == TRAIN).cast("int")
    )


def _blocks_by_split(batch: PairBatch, width: int) -> Iterator[Block]:
    signals = _compute_signals(batch, width)
    ids = {
        "query_ids": np.asarray(batch.queries["query_id"]),
        "product_ids": np.asarray(batch.products["product_id"]),
    }
    for is_train, indices in rows_by_value(
        np.asarray(batch.queries["trains"])[batch.query_rows]
    ):
        yield batch.take(indices).vector_block(width) | ids | {
            "signals": signals[indices],
            "trains": np.array(is_train),
        }


def _compute_signals(batch: PairBatch, width: int) -> np.ndarray:
    """Compute ``_SIGNALS`` for each pair. A text field's signal is the fraction of query tokens it contains."""
    cosines = batch.cosines(*batch.vectors(width))
    query_class = pc.utf8_lower(batch.queries["query_class"]).take(batch.query_rows)
    same_class = pc.equal(
        query_class,
        pc.utf8_lower(batch.products["product_class"]).take(batch.product_rows),
    )

    query_tokens = TokenOccurrences.in_texts(batch.queries["query"])
    query_counts = query_tokens.counts(query_tokens.distinct)
    tokens_by_query = to_lists(
        query_counts.columns,
        np.bincount(query_counts.rows, minlength=query_tokens.text_count),
    )
    tokens_by_pair = tokens_by_query.take(batch.query_rows)
    pair_indices = element_rows(tokens_by_pair)
    query_lengths = list_lengths(tokens_by_pair)
    lookup_keys = batch.product_rows[pair_indices] * len(
        query_tokens.distinct
    ) + np.asarray(tokens_by_pair.flatten())

    signals = {
        "intercept": np.ones(len(cosines)),
        "cosine": cosines,
        "squared_cosine": cosines**2,
        "blind": cosines == 0,
        "same_class": np.asarray(same_class.fill_null(False)),
        "other_class": ~np.asarray(same_class.fill_null(True)),
        "query_length": np.log1p(query_lengths),
        **{
            name: np.asarray(batch.products[name])[batch.product_rows]
            for name in _RATING_SIGNALS
        },
    }
    for field in _TEXT_FIELDS:
        field_counts = TokenOccurrences.in_texts(batch.products[field]).counts(
            query_tokens.distinct
        )
        is_match = np.isin(
            lookup_keys,
            field_counts.rows * len(query_tokens.distinct) + field_counts.columns,
        )
        signals[field] = np.bincount(
            pair_indices, is_match, len(tokens_by_pair)
        ) / query_lengths.clip(min=1)
    return np.stack([signals[name] for name in _SIGNALS], axis=1, dtype=np.float32)


def _iter_features(block: Block) -> Iterator[tuple[slice, np.ndarray]]:
    for chunk, queries, products in iter_normalized_pairs(block):
        yield chunk, np.hstack([block["signals"][chunk], queries * products])


def _newton_step(blocks: Blocks, coefficients: np.ndarray) -> np.ndarray:
    """Run one pass of iteratively reweighted least squares and return the updated coefficients."""
    shape = (len(coefficients) + 2, len(coefficients) + 2)

    def compute_block_sums(block: Block) -> np.ndarray:
        sums = np.zeros(shape)
        for chunk, features in _iter_features(block):
            log_odds = features @ coefficients
            predicted = _logistic(log_odds)
            variances = (predicted * (1 - predicted)).clip(min=1e-6)
            targets = log_odds + (block["scores"][chunk] - predicted) / variances
            sums += NormalEquations.sums_of(
                features, targets, block["weights"][chunk] * variances
            )
        return sums

    equations = NormalEquations(blocks.sum(compute_block_sums, shape))
    return equations.solve(L2_PENALTY / max(equations.rows, 1))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
