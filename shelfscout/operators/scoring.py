"""Task-level vector search: score a task's queries against its product batches.

A single-precision matrix multiplication gives a lower bound on every cost. Only pairs that may still be within
their query's cost limit are scored in double precision, so the result is exact and equal vectors tie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscout import matrices
from shelfscout.matrices import (
    Lists,
    chunk_slices,
    row_dots,
    squared_row_norms,
    rows_by_value,
)
from shelfscout.operators.bundles import MIN_QUERIES, QueryBundles

# The result column name for each metric.
METRIC_COLUMNS = {"l2sq": "distance", "cosine": "cosine", "dot": "dot"}

_PRODUCT_BATCH_SIZE = 2048
_SCORES_PER_BATCH = 1 << 17
_ELEMENTS_PER_BLOCK = 1 << 21

VectorReader = Callable[[Lists], np.ndarray]

# Query indices, and the indices of the product rows that all of those queries are compared with.
Run = tuple[np.ndarray, np.ndarray]


def read_dense(queries: Lists, width: int) -> tuple[np.ndarray, VectorReader]:
    """Return the query embedding matrix and a function that converts product embeddings to a matrix."""
    return matrices.to_matrix_or_zeros(
        queries, width
    ), lambda products: matrices.to_matrix_or_zeros(products, width)


@dataclass(frozen=True)
class ScoringConfig:
    """Settings for comparing vectors.

    Values are ranked after rounding to ``decimals``, and those worse than ``cutoff`` are excluded.
    Override ``read`` to support sparse or quantized embeddings.
    """

    width: int
    metric: str = "l2sq"
    decimals: int | None = None
    cutoff: float | None = None
    read: Callable[[Lists, int], tuple[np.ndarray, VectorReader]] = read_dense

    def __post_init__(self):
        if self.metric not in METRIC_COLUMNS:
            raise ValueError(
                f"Unknown metric '{self.metric}'; choose one of {sorted(METRIC_COLUMNS)}."
            )

    @property
    def column(self) -> str:
        return METRIC_COLUMNS[self.metric]

    def prepared(self, vectors: np.ndarray) -> np.ndarray:
        return matrices.unit_rows(vectors) if self.metric == "cosine" else vectors

    def values(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Compute the metric row-wise for two matrices of prepared vectors."""
        return (
            squared_row_norms(queries - products)
            if self.metric == "l2sq"
            else row_dots(queries, products)
        )

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Convert metric values to ranking costs, where smaller is better."""
        signed = values if self.metric == "l2sq" else -values
        return (
            signed if self.decimals is None else np.round(signed, self.decimals) + 0.0
        )


def search_batches(
    queries: pa.Table,
    products: Iterable[pa.RecordBatch],
    scoring: ScoringConfig,
    k: int | None,
    carry: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Return each query's top ``k`` products, or all products within the cutoff if ``k`` is None.

    Output rows contain the query's key columns, product_id, the ``carry`` columns, the metric value and its cost.
    """
    return _scan_products(
        products, [_SearchState(queries, scoring, k, carry, scoring.column)]
    )


def search_by_metric(
    queries: pa.Table,
    products: Iterable[pa.RecordBatch],
    scorings: Sequence[ScoringConfig],
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Search like ``search_batches``, using each query's ``metric``. All values go into the first config's column."""
    queries_by_metric = (
        (queries.filter(pc.field("metric") == scoring.metric).combine_chunks(), scoring)
        for scoring in scorings
    )
    return _scan_products(
        products,
        [
            _SearchState(subset, scoring, k, (), scorings[0].column)
            for subset, scoring in queries_by_metric
            if len(subset)
        ],
    )


def _scan_products(
    products: Iterable[pa.RecordBatch], searches: Sequence[_SearchState]
) -> Iterator[pa.RecordBatch]:
    for batch in products:
        for search in searches:
            yield from search.offer(batch)
    for search in searches:
        yield from search.finish()


class _SearchState:
    """A set of queries and their buffered hits. If ``k`` is None, hits are emitted as soon as they are found."""

    def __init__(
        self,
        queries: pa.Table,
        scoring: ScoringConfig,
        k: int | None,
        carry: Sequence[str],
        column: str,
    ):
        self.scoring = scoring
        self.k = k
        self.carry = carry
        self.column = column
        self.keys = queries.drop_columns(
            [name for name in ("embedding", "groups") if name in queries.column_names]
        )
        self.screen = _CandidateFilter(queries, scoring, k)
        self.held = []

    def offer(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[chunk]
            for chunk in chunk_slices(
                len(batch), _ELEMENTS_PER_BLOCK // self.scoring.width
            )
        ):
            for query_indices, rows, values in self.screen.matches(block):
                hit_columns = {
                    name: block[name].take(rows) for name in ("product_id", *self.carry)
                }
                hit_columns |= {
                    self.column: values,
                    "cost": self.scoring.costs(values),
                    "query_no": query_indices,
                }
                self.held.append(pa.table(hit_columns))
                if self.k is None:
                    yield from _with_query_keys(self.held.pop(), self.keys)
                elif sum(map(len, self.held)) > 2 * self.k * len(self.keys):
                    self.held = [self.screen.keep_best(pa.concat_tables(self.held))]

    def finish(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            yield from _with_query_keys(
                self.screen.keep_best(pa.concat_tables(self.held)), self.keys
            )


class _CandidateFilter:
    """Prunes products whose cost exceeds the ``limit`` tracked for each of a task's queries.

    A limit starts at the cutoff or the query's ceiling and decreases as hits are found. When costs are rounded, it is
    padded by half a rounding step so that products that would tie are not pruned.
    """

    def __init__(self, queries: pa.Table, scoring: ScoringConfig, k: int | None):
        self.scoring, self.k = scoring, k
        vectors, self.read_products = scoring.read(queries["embedding"], scoring.width)
        self.vectors = scoring.prepared(vectors)
        self.squares = squared_row_norms(self.vectors)
        cutoff = (
            np.inf
            if scoring.cutoff is None
            else float(scoring.costs(np.float64(scoring.cutoff)))
        )
        ceilings = (
            np.asarray(queries["ceiling"])
            if "ceiling" in queries.column_names
            else np.inf
        )
        self.worst = np.fmin(np.full(len(queries), cutoff), ceilings)
        self.half_step = (
            0.0 if scoring.decimals is None else 0.51 * 10.0**-scoring.decimals
        )
        self.limit = np.where(self.squares > 0, self.worst + self.half_step, -np.inf)
        self.groups = (
            _query_indices_by_group(queries["groups"])
            if "groups" in queries.column_names
            else None
        )
        self.times = (
            np.asarray(queries["as_of"].cast(pa.int64()))
            if "as_of" in queries.column_names
            else None
        )
        self.left_factors = {}
        can_bundle = (
            self.groups is None and np.count_nonzero(self.squares) >= MIN_QUERIES
        )
        self.bundles = (
            QueryBundles(self.vectors)
            if can_bundle and scoring.metric == "l2sq"
            else None
        )

    def matches(
        self, block: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query index, block row, exact value) for the pairs that pass the filter, in bounded batches."""
        vectors = self.scoring.prepared(self.read_products(block["embedding"]))
        candidates = self._candidates(block, vectors)
        for query_indices, rows, lower_bounds in _coalesce_batches(
            candidates, _SCORES_PER_BATCH
        ):
            within_limit = (lower_bounds <= self.limit[query_indices]) & (
                lower_bounds < np.inf
            )
            query_indices = query_indices[within_limit]
            rows = rows[within_limit]
            values = matrices.map_row_pairs(
                self.scoring.values, self.vectors, vectors, query_indices, rows
            )
            is_match = self.scoring.costs(values) <= self.worst[query_indices]
            yield query_indices[is_match], rows[is_match], values[is_match]

    def keep_best(self, hits: pa.Table) -> pa.Table:
        """Keep the top ``k`` hits per query, and tighten each query's limit using the cost of its k-th hit."""
        hits = hits.combine_chunks().sort_by(
            [(name, "ascending") for name in ("query_no", "cost", "product_id")]
        )
        query_indices = np.asarray(hits["query_no"])
        costs = np.asarray(hits["cost"])
        ranks = matrices.positions_in_runs(np.diff(query_indices, prepend=-1) != 0)
        self._tighten(
            query_indices[ranks == self.k - 1],
            costs[ranks == self.k - 1] + self.half_step,
        )
        return hits.filter(ranks < self.k)

    def _candidates(
        self, block: pa.RecordBatch, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query index, row, lower bound) for the pairs whose lower bound is within their query's limit."""
        squared_norms = squared_row_norms(vectors)
        left, right, error = self._bounding_factors(vectors, squared_norms)
        starts, ends = (
            (None, None) if self.times is None else _validity_intervals(block)
        )
        for run_queries, rows in self._runs(block, vectors):
            products = right[rows].T
            max_squared_norm = squared_norms[rows].max()
            for chunk in chunk_slices(len(run_queries), _SCORES_PER_BATCH // len(rows)):
                lower_bounds = left.take(run_queries[chunk], axis=0) @ products
                if self.times is not None:
                    times = self.times[run_queries[chunk], None]
                    lower_bounds[(times < starts[rows]) | (times >= ends[rows])] = (
                        np.inf
                    )
                query_indices, lower_bounds = self._with_a_chance(
                    run_queries[chunk], lower_bounds
                )
                within_limit = lower_bounds <= self.limit[query_indices, None].astype(
                    lower_bounds.dtype
                )
                if self.k and np.count_nonzero(within_limit) > 2 * self.k * len(
                    query_indices
                ):
                    # The k-th smallest lower bound plus its error margin is an upper bound on the k-th best cost.
                    kth_bound = np.partition(lower_bounds, self.k - 1, axis=1)[
                        :, self.k - 1
                    ]
                    self._tighten(
                        query_indices,
                        kth_bound
                        + 2 * error * (self.squares[query_indices] + max_squared_norm)
                        + 2 * self.half_step,
                    )
                    within_limit = lower_bounds <= self.limit[
                        query_indices, None
                    ].astype(lower_bounds.dtype)
                query_offsets, product_offsets = np.divmod(
                    matrices.sparse_flatnonzero(within_limit), len(rows)
                )
                yield query_indices[query_offsets], rows[product_offsets], lower_bounds[
                    query_offsets, product_offsets
                ]

    def _with_a_chance(
        self, query_indices: np.ndarray, lower_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop queries whose smallest lower bound exceeds their limit. Once limits are tight, this prunes most."""
        has_candidates = lower_bounds.min(axis=1) <= self.limit[query_indices]
        return query_indices[has_candidates], lower_bounds[has_candidates]

    def _bounding_factors(
        self, vectors: np.ndarray, squared_norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Build two matrices whose product is a lower bound: each cost minus ``error`` times the summed squared norms."""
        dtype = (
            matrices.select_float_dtype(self.squares, squared_norms)
            if self.scoring.decimals is None
            else np.float64
        )
        error = 2 * (self.scoring.width + 8) * float(np.finfo(dtype).eps)
        norm_weight, dot_weight = (
            (1.0 - error, -2.0) if self.scoring.metric == "l2sq" else (-error, -1.0)
        )
        if dtype not in self.left_factors:
            left = [
                dot_weight * self.vectors,
                norm_weight * self.squares[:, None],
                np.ones((len(self.vectors), 1)),
            ]
            self.left_factors[dtype] = np.hstack(left, dtype=dtype)
        right = np.hstack(
            [vectors, np.ones((len(vectors), 1)), norm_weight * squared_norms[:, None]],
            dtype=dtype,
        )
        return self.left_factors[dtype], right, error

    def _runs(self, block: pa.RecordBatch, vectors: np.ndarray) -> Iterator[Run]:
        if self.groups is None:
            groups, passes = np.zeros(len(block), dtype=int), [
                {0: np.arange(len(self.vectors))}
            ]
        else:
            group_names, passes = self.groups
            groups = np.asarray(pc.index_in(block["group"], group_names).fill_null(-1))
        max_duplicates = self.k if self.k and self.times is None else len(block)
        rows = select_candidate_rows(
            groups, np.asarray(block["product_id"]), vectors, max_duplicates
        )
        if self.bundles:
            bundle_runs = self.bundles.runs(
                vectors[rows], self.limit, _PRODUCT_BATCH_SIZE
            )
            return ((query_indices, rows[run]) for query_indices, run in bundle_runs)
        runs = [
            (group, rows[members[chunk]])
            for group, members in rows_by_value(groups[rows])
            for chunk in chunk_slices(len(members), _PRODUCT_BATCH_SIZE)
        ]
        return (
            (query_indices[group], run)
            for query_indices in passes
            for group, run in runs
            if group in query_indices
        )

    def _tighten(self, query_indices: np.ndarray, limits: np.ndarray) -> None:
        self.limit[query_indices] = np.minimum(self.limit[query_indices], limits)


def _validity_intervals(block: pa.RecordBatch) -> list[np.ndarray]:
    """Return each product's validity start and end, using the int64 minimum and maximum for null bounds."""
    defaults = {
        "valid_from": np.iinfo(np.int64).min,
        "valid_to": np.iinfo(np.int64).max,
    }
    return [
        np.asarray(block[name].cast(pa.int64()).fill_null(default))
        for name, default in defaults.items()
    ]


def select_candidate_rows(
    groups: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Select the non-zero rows in searched groups. Of equal vectors in a group, only the ``k`` smallest ids can be hits."""
    fingerprints = np.einsum(
        "ij,j->i", vectors, np.sqrt(np.arange(vectors.shape[1]) + 2.0)
    )
    order = np.lexsort((ids, fingerprints, groups))
    order = order[((groups >= 0) & vectors.any(axis=1))[order]]
    possible_duplicates = np.flatnonzero(
        (np.diff(fingerprints[order]) == 0) & (np.diff(groups[order]) == 0)
    )
    starts_run = np.ones(len(order), dtype=bool)
    starts_run[possible_duplicates + 1] = (
        vectors[order[possible_duplicates]] != vectors[order[possible_duplicates + 1]]
    ).any(axis=1)
    return order[matrices.positions_in_runs(starts_run) < k]


def _query_indices_by_group(
    groups: pa.ChunkedArray,
) -> tuple[pa.Array, list[dict[int, np.ndarray]]]:
    """Return the searched groups and, for each of two passes, a mapping from group index to query indices.

    The first pass covers each query's first group. It tends to hold the best hits, which tighten the limit for the rest.
    """
    encoded_groups = pc.list_flatten(groups.combine_chunks()).dictionary_encode()
    query_indices = matrices.element_rows(groups)

    def group_queries(
        group_indices: np.ndarray, pass_queries: np.ndarray
    ) -> dict[int, np.ndarray]:
        return {
            group_index: pass_queries[entries]
            for group_index, entries in rows_by_value(group_indices)
        }

    is_first = np.diff(query_indices, prepend=-1) != 0
    passes = [
        group_queries(np.asarray(encoded_groups.indices)[mask], query_indices[mask])
        for mask in (is_first, ~is_first)
    ]
    return encoded_groups.dictionary, passes


def _coalesce_batches(
    batches: Iterable[tuple[np.ndarray, ...]], min_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate small batches to reduce per-batch overhead. All but the last have at least ``min_rows`` rows."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch[0])
        if num_rows >= min_rows:
            yield [np.concatenate(arrays) for arrays in zip(*pending)]
            pending, num_rows = [], 0
    if num_rows:
        yield [np.concatenate(arrays) for arrays in zip(*pending)]


def _with_query_keys(hits: pa.Table, keys: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in hits.to_batches(max_chunksize=matrices.CACHE_BLOCK_ELEMENTS):
        query_keys = keys.take(batch["query_no"])
        hit_data = batch.drop_columns("query_no")
        yield from pa.table(
            query_keys.columns + hit_data.columns,
            query_keys.column_names + hit_data.column_names,
        ).to_batches()
