"""Join judged query-product pairs with the vectors or texts of both sides.

A vector is much larger than a judgment, and a product has many judgments. Judgments are therefore collected into
bounded lists per product before the join, so each product vector is transferred once per list, not once per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.bounded import create_local_dataframe, store_and_weigh
from shelfscout.encoders import Encoder
from shelfscout.functions.grades import label_score
from shelfscout.functions.vectors import (
    MEASURES_SCHEMA,
    is_finite,
    is_searchable,
    measure_pairs,
)
from shelfscout.matrices import element_rows, pair_dots, to_matrix, unit_rows
from shelfscout.operators.blocks import Block, Blocks, StoredBlocks
from shelfscout.operators.catalog import listings
from shelfscout.operators.skew import Salting, salted_join

# Maximum judgments per list. Products with more are split across several lists.
LIST_ROWS = 20_000


@dataclass(frozen=True)
class PairBatch:
    """A task-local batch of pairs. Pair ``i`` refers to ``queries[query_rows[i]]`` and ``products[product_rows[i]]``."""

    pairs: pa.RecordBatch
    queries: pa.RecordBatch
    products: pa.RecordBatch
    query_rows: np.ndarray
    product_rows: np.ndarray

    def take(self, pairs: np.ndarray) -> PairBatch:
        """Return a batch containing only the pairs at the given indices."""
        selected = self.pairs.take(pairs)
        return replace(
            self,
            pairs=selected,
            query_rows=self.query_rows[pairs],
            product_rows=self.product_rows[pairs],
        )

    def vectors(self, width: int, column: str = "embedding") -> list[np.ndarray]:
        """Return the query and product vectors in ``column`` as matrices, preserving the stored dtype."""
        return [
            to_matrix(side[column], width, dtype=None)
            for side in (self.queries, self.products)
        ]

    def cosines(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Return each pair's cosine similarity, or 0 if either vector is zero."""
        return pair_dots(
            unit_rows(queries), unit_rows(products), self.query_rows, self.product_rows
        ).clip(-1, 1)

    def weights(self) -> np.ndarray:
        """Return how many rows each pair represents, by multiplying the pair, query and product ``weight`` columns."""
        weights = np.ones(len(self.pairs), dtype=np.int64)
        for table, indices in (
            (self.pairs, ...),
            (self.queries, self.query_rows),
            (self.products, self.product_rows),
        ):
            if "weight" in table.column_names:
                weights *= np.asarray(table["weight"])[indices]
        return weights

    def grades(self) -> Block:
        """Return the row indices, scores and weights needed for model fitting."""
        return {
            "query_rows": self.query_rows.astype(np.int32),
            "product_rows": self.product_rows.astype(np.int32),
            "scores": np.asarray(self.pairs["score"]),
            "weights": self.weights().astype(np.float64),
        }

    def vector_block(self, width: int) -> Block:
        """Return the ``grades`` block with the embedding matrices added as ``queries`` and ``products``."""
        queries, products = self.vectors(width)
        return self.grades() | {"queries": queries, "products": products}


@dataclass(frozen=True)
class JudgedPairs:
    """The inner join of ``pairs`` with ``queries`` on query_id and with ``products`` on product_id.

    ``keeps`` returns a boolean mask over a batch of products, for filters that are much cheaper in the Python worker.
    """

    pairs: DataFrame
    queries: DataFrame
    products: DataFrame
    salting: Salting
    keeps: Callable[[pa.RecordBatch], np.ndarray] | None = None

    def encoded(
        self, encoder: Encoder, output_column: str = "embedding"
    ) -> JudgedPairs:
        """Add query and product embeddings to text pairs. Texts are encoded before the join, not once per pair."""
        queries = encoder.encode(self.queries, "query", output_column)
        return replace(
            self,
            queries=queries,
            products=encoder.encode(self.products, "product_text", output_column),
        )

    def without_texts(self) -> JudgedPairs:
        """Drop the text columns from encoded pairs to avoid shuffling them."""
        return replace(
            self,
            queries=self.queries.drop("query"),
            products=self.products.drop("product_text"),
        )

    def with_columns(
        self, compute: Callable[[PairBatch], Mapping], schema: str
    ) -> DataFrame:
        """Return the joined ``pairs`` rows with the extra columns produced by ``compute`` and declared in ``schema``."""
        joined, read_pairs = self._joined()
        pair_columns = self.pairs.columns

        def measure_judged_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chain.from_iterable(map(read_pairs, batches)):
                keyed_pairs = batch.pairs.append_column(
                    "product_id", batch.products["product_id"].take(batch.product_rows)
                )
                keyed_pairs = keyed_pairs.append_column(
                    "query_id", batch.queries["query_id"].take(batch.query_rows)
                )
                yield pa.record_batch(
                    {
                        **{name: keyed_pairs[name] for name in pair_columns},
                        **compute(batch),
                    }
                )

        return joined.mapInArrow(
            measure_judged_pairs, f"{self.pairs.schema.toNullable().toDDL()}, {schema}"
        )

    def blocks(self, to_blocks: Callable[[PairBatch], Iterable[Block]]) -> Blocks:
        """Convert the joined pairs to blocks by applying ``to_blocks`` to each batch."""
        joined, read_pairs = self._joined()
        return Blocks(
            joined, lambda batch: chain.from_iterable(map(to_blocks, read_pairs(batch)))
        )

    def stored_vectors(self, width: int) -> StoredBlocks:
        """Materialize each batch's ``vector_block`` for iterative model fitting."""
        return self.blocks(lambda batch: [batch.vector_block(width)]).stored("scores")

    def _joined(
        self,
    ) -> tuple[DataFrame, Callable[[pa.RecordBatch], Iterator[PairBatch]]]:
        """Return the products joined with their ``judged`` pair lists, and a function that decodes those batches."""
        payload_columns = [
            name
            for name in self.pairs.columns
            if name not in ("query_id", "product_id")
        ]
        pairs, products, salt_columns = self.salting.apply(self.pairs, self.products)
        pairs, broadcast_queries = _attach_queries(pairs, self.queries)
        join_keys = ["product_id", *salt_columns]
        judgment_lists = (
            pairs.repartition(*join_keys)
            .sortWithinPartitions("product_id")
            .withColumn(
                "list_no", F.expr(f"monotonically_increasing_id() DIV {LIST_ROWS}")
            )
            .groupBy(*join_keys, "list_no")
            .agg(F.collect_list(F.struct("asker", *payload_columns)).alias("judged"))
        )
        # Force a sort-merge join: Spark estimates each array as one element and would broadcast far too much data.
        joined = judgment_lists.join(products.hint("merge"), join_keys).drop(
            "list_no", *salt_columns
        )
        return joined, partial(
            _iter_pair_batches, shared_queries=broadcast_queries, keeps=self.keeps
        )


def scored_judgments(judgments: DataFrame) -> DataFrame:
    """Return (query_id, product_id, score) for judgments where both ids are non-null."""
    valid_judgments = judgments.where("query_id IS NOT NULL AND product_id IS NOT NULL")
    return valid_judgments.select(
        "query_id", "product_id", label_score().alias("score")
    )


def aggregate_pair_grades(judgments: DataFrame) -> DataFrame:
    """Aggregate judgments by (query_id, product_id) into a mean ``score``, with the row count as ``weight``."""
    pairs = scored_judgments(judgments).groupBy("query_id", "product_id")
    return pairs.agg(F.avg("score").alias("score"), F.count("*").alias("weight"))


def vector_pairs(
    judgments: DataFrame,
    query_vectors: DataFrame,
    product_vectors: DataFrame,
    width: int,
    *,
    distinct: bool = False,
    nonzero: bool = False,
) -> JudgedPairs:
    """Return scored judgments whose embeddings both have ``width`` finite elements and, optionally, are ``nonzero``.

    With ``distinct``, pairs are deduplicated by ``aggregate_pair_grades``. A product then has at most one pair
    per query, so there are no hot keys.
    """

    def has_valid_embedding(products: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(products["embedding"], width, dtype=None)
        return np.isfinite(vectors).all(axis=1) & (vectors.any(axis=1) | (not nonzero))

    return JudgedPairs(
        aggregate_pair_grades(judgments) if distinct else scored_judgments(judgments),
        query_vectors.where(
            is_searchable("embedding", width)
            if nonzero
            else is_finite("embedding", width)
        ),
        product_vectors.where(F.size("embedding") == width),
        Salting("product_id") if distinct else Salting.measure("product_id", judgments),
        has_valid_embedding,
    )


def text_pairs(
    products: DataFrame, queries: DataFrame, judgments: DataFrame
) -> JudgedPairs:
    """Join scored judgments with all their query and product texts. Duplicate texts are collapsed into weights."""
    weight = F.count("*").alias("weight")
    return JudgedPairs(
        scored_judgments(judgments),
        queries.select("query_id", "query")
        .dropna()
        .groupBy("query_id", "query")
        .agg(weight),
        listings(products).groupBy("product_id", "product_text").agg(weight),
        Salting.measure("product_id", judgments, products),
    )


def with_cosines(
    pairs: JudgedPairs, width: int, factors: np.ndarray | None = None
) -> DataFrame:
    """Add each pair's ``cosine`` and, if ``factors`` is given, the ``tuned_cosine`` of the rescaled vectors."""
    scales = {"cosine": np.ones(width)} | (
        {} if factors is None else {"tuned_cosine": factors}
    )

    def compute_cosines(batch: PairBatch) -> dict[str, np.ndarray]:
        queries, products = batch.vectors(width)
        return {
            name: batch.cosines(queries * scale, products * scale)
            for name, scale in scales.items()
        }

    return pairs.with_columns(
        compute_cosines, ", ".join(f"{name} double" for name in scales)
    )


def with_text_cosines(pairs: JudgedPairs, encoders: Mapping[str, Encoder]) -> DataFrame:
    """Add ``weight`` to the output of ``text_pairs``, plus ``<name>_cosine`` and ``<name>_blind`` for each encoder.

    ``<name>_blind`` is true if either text encodes to a zero vector. All encoders share a single join.
    """
    widths = {name: encoder.width for name, encoder in encoders.items()}
    for name, encoder in encoders.items():
        pairs = pairs.encoded(encoder, f"{name}_vector")

    def compute_cosines(batch: PairBatch) -> dict[str, np.ndarray]:
        columns = {"weight": batch.weights()}
        for name, width in widths.items():
            queries, products = batch.vectors(width, f"{name}_vector")
            both_nonzero = (
                queries.any(axis=1)[batch.query_rows]
                & products.any(axis=1)[batch.product_rows]
            )
            columns |= {
                f"{name}_cosine": batch.cosines(queries, products),
                f"{name}_blind": ~both_nonzero,
            }
        return columns

    metrics_schema = ", ".join(
        f"{name}_cosine double, {name}_blind boolean" for name in encoders
    )
    return pairs.without_texts().with_columns(
        compute_cosines, f"weight bigint, {metrics_schema}"
    )


def compute_similarities(
    judgments: DataFrame, query_vectors: DataFrame, product_vectors: DataFrame
) -> DataFrame:
    """Return the score, cosine, dot product and distance for each judgment with both embeddings stored.

    The three metrics are null if either embedding is invalid or their widths differ.
    """

    def compute_metrics(batch: PairBatch) -> dict[str, pa.Array]:
        queries = batch.queries["embedding"]
        products = batch.products["embedding"]
        metrics = measure_pairs(queries, products, batch.query_rows, batch.product_rows)
        return dict(zip(metrics.column_names, metrics.columns))

    scored = judgments.select(
        "id", "query_id", "product_id", label_score().alias("score")
    )
    pairs = JudgedPairs(
        scored, query_vectors, product_vectors, Salting.measure("product_id", judgments)
    )
    return pairs.with_columns(compute_metrics, MEASURES_SCHEMA)


def _attach_queries(
    pairs: DataFrame, queries: DataFrame
) -> tuple[DataFrame, Broadcast | None]:
    """Add ``asker``: a row index into the broadcast queries, or the full query row if they are too big to broadcast."""
    queries, can_broadcast = store_and_weigh(queries)
    pairs = pairs.where("product_id IS NOT NULL")
    if not can_broadcast:
        return (
            salted_join(
                pairs,
                queries.select("query_id", F.struct("*").alias("asker")),
                "query_id",
            ),
            None,
        )
    spark = pairs.sparkSession
    query_table = queries.toArrow().combine_chunks()
    lookup_columns = {
        "query_id": query_table["query_id"],
        "asker": np.arange(len(query_table)),
    }
    index_lookup = F.broadcast(
        create_local_dataframe(spark, "query_id bigint, asker int", lookup_columns)
    )
    return pairs.join(index_lookup, "query_id"), spark.sparkContext.broadcast(
        query_table
    )


def _iter_pair_batches(
    batch: pa.RecordBatch, shared_queries: Broadcast | None, keeps: Callable | None
) -> Iterator[PairBatch]:
    batch = batch.filter(keeps(batch)) if keeps else batch
    if len(batch) == 0:
        return
    pairs = pa.RecordBatch.from_struct_array(batch["judged"].flatten())
    if shared_queries is None:
        queries = pa.RecordBatch.from_struct_array(pairs["asker"])
        query_rows = np.arange(len(pairs))
    else:
        query_refs = pairs["asker"].dictionary_encode()
        [queries], query_rows = shared_queries.value.take(
            query_refs.dictionary
        ).to_batches(), np.asarray(query_refs.indices)
    yield PairBatch(pairs, queries, batch, query_rows, element_rows(batch["judged"]))
