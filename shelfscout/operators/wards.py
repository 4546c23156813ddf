"""Query routing and search for shard groups: neighbouring shards of a cell tree that fit in one task.

A query is sent once to each group in which it probes a shard. Cell selection and search run within that task, so
only the hits are passed downstream. All work is batched by a fixed number of scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscout import matrices
from shelfscout.matrices import (
    SparseMatrix,
    chunk_slices,
    squared_row_norms,
    rows_by_value,
    to_lists,
    to_matrix,
)
from shelfscout.operators.scoring import (
    ScoringConfig,
    select_candidate_rows,
    search_batches,
)

HITS_SCHEMA = "candidates bigint, hits array<struct<cost: double, product_id: bigint, value: double, cell: bigint>>"
ASSIGNMENT_SCHEMA = "mean double, distance double, cell bigint"

_SCORES_PER_BATCH = 1 << 18
_ROWS_PER_BATCH = 8192

# Spread of the empty sentinel cell used to pad short rows.
_UNREACHABLE_COST = 1e300


@dataclass(frozen=True)
class Clusters:
    """Statistics for regions or cells. A cluster's spread is its members' mean squared distance to the centroid."""

    centres: np.ndarray
    spreads: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class ProbeConfig:
    """Settings that control which clusters a query probes.

    A query probes the clusters within ``reach``, or its top ``probes`` clusters if that is set. More are added
    until the selection contains at least ``fewest`` candidates.
    """

    reach: float
    fewest: int
    probes: int | None = None

    def choose(
        self, distances: np.ndarray, spreads: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the clusters to probe, given one row of squared centroid distances per query."""
        means = distances + spreads
        sizes = np.broadcast_to(sizes, distances.shape)
        optimistic_costs = means - 2 * self.reach * np.sqrt(distances * spreads)
        is_probed = optimistic_costs <= (
            -np.inf if self.probes else means.min(axis=1, keepdims=True)
        )
        underfilled = np.flatnonzero(sizes.sum(axis=1, where=is_probed) < self.fewest)[
            :, None
        ]
        max_probes = min(max(self.fewest, self.probes or 0), distances.shape[1])
        top_idx = np.argpartition(
            optimistic_costs[underfilled[:, 0]], max_probes - 1, axis=1
        )[:, :max_probes]
        top_idx.sort(axis=1)
        top_idx = np.take_along_axis(
            top_idx,
            np.argsort(optimistic_costs[underfilled, top_idx], axis=1, kind="stable"),
            axis=1,
        )
        top_sizes = sizes[underfilled, top_idx]
        is_probed[underfilled, top_idx] = (
            np.arange(max_probes) < (self.probes or 0)
        ) | (np.cumsum(top_sizes, axis=1) - top_sizes < self.fewest)
        return is_probed & (sizes > 0)


def group_shards(centroids: np.ndarray, sizes: np.ndarray, max_rows: int) -> np.ndarray:
    """Return each shard's group id, merging the nearest shards first into groups of at most ``max_rows`` rows."""
    group_ids = np.arange(len(sizes))
    sizes = np.maximum(sizes, 1)
    while merge_pairs := _nearest_merge_pairs(centroids, sizes, max_rows):
        labels = np.arange(len(sizes))
        merged_sizes = sizes.copy()
        for left, right in map(labels.take, merge_pairs):
            if left != right and merged_sizes[left] + merged_sizes[right] <= max_rows:
                labels[labels == right] = left
                merged_sizes[left] += merged_sizes[right]
        roots, labels = np.unique(labels, return_inverse=True)
        weighted_sums = (
            SparseMatrix(labels, np.arange(len(sizes)), sizes, (len(roots), len(sizes)))
            @ centroids
        )
        group_ids = labels[group_ids]
        centroids = weighted_sums / merged_sizes[roots, None]
        sizes = merged_sizes[roots]
    return group_ids


def route_queries(
    queries: np.ndarray,
    regions: Clusters,
    region_shards: pa.Array,
    group_ids: np.ndarray,
    probing: ProbeConfig,
) -> pa.Array:
    """Return the shards of the regions that each query probes, as one list per shard group, nearest first."""
    routes = []
    centroid_sq_norms = squared_row_norms(regions.centres)
    for batch in (
        queries[chunk]
        for chunk in chunk_slices(
            len(queries), _SCORES_PER_BATCH // len(centroid_sq_norms)
        )
    ):
        distances = _squared_distances(batch, regions.centres, centroid_sq_norms)
        query_idx, region_idx = np.nonzero(
            probing.choose(distances, regions.spreads, regions.sizes)
        )
        shard_lists = region_shards.take(region_idx)
        shard_ids = np.asarray(shard_lists.flatten())
        probe_idx = matrices.element_rows(shard_lists)
        route_keys = query_idx[probe_idx] * len(group_ids) + group_ids[shard_ids]
        unique_keys, lengths = np.unique(route_keys, return_counts=True)
        shards_by_group = to_lists(
            shard_ids[
                np.lexsort((distances[query_idx, region_idx][probe_idx], route_keys))
            ],
            lengths,
        )
        routes.append(
            to_lists(
                shards_by_group,
                np.bincount(unique_keys // len(group_ids), minlength=len(batch)),
            )
        )
    return pa.concat_arrays(routes)


class ShardGroup:
    """The cells of one shard group.

    Each row of ``visits`` is a query routed to this group, with its key (``asker``), its ``embedding`` and the
    shards to probe (``districts``).
    """

    def __init__(
        self, cells: pa.Table, width: int, district_cells: int, probing: ProbeConfig
    ):
        cells = cells.sort_by("cell")
        self.width = width
        self.district_cells = district_cells
        self.probing = probing
        self.names = np.asarray(cells["cell"])
        self.centres = to_matrix(cells["centre"], width)
        self.districts, self.centre_squares = (
            self.names // district_cells,
            squared_row_norms(self.centres),
        )
        self.spreads = np.append(cells["spread"], _UNREACHABLE_COST)
        self.sizes = np.append(cells["size"], 0)

    def place(self, visits: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the cells selected for each query, as ``asker`` plus the ``ASSIGNMENT_SCHEMA`` columns."""
        for batch, query_idx, cells, distances in self._choices(visits):
            columns = {
                "mean": distances + self.spreads[cells],
                "distance": distances,
                "cell": self.names[cells],
            }
            yield pa.record_batch({"asker": batch["asker"].take(query_idx), **columns})

    def search(
        self, visits: pa.Table, members: pa.Table, scoring: ScoringConfig, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` ``members`` in its probed cells, as ``asker`` plus the ``HITS_SCHEMA`` columns."""
        probes_all_cells = self.district_cells == 1 and not self.probing.probes
        return (_search_shards if probes_all_cells else self._search_cells)(
            visits, members, scoring, k
        )

    def _search_cells(
        self, visits: pa.Table, members: pa.Table, scoring: ScoringConfig, k: int
    ) -> Iterator[pa.RecordBatch]:
        member_cells = np.searchsorted(self.names, members["cell"])
        ids = np.asarray(members["product_id"])
        vectors = scoring.prepared(
            to_matrix(members["embedding"], self.width, dtype=None)
        )
        rows_by_cell = select_candidate_rows(member_cells, ids, vectors, k)
        cell_sizes, scored_counts = (
            np.bincount(idx, minlength=len(self.names))
            for idx in (member_cells, member_cells[rows_by_cell])
        )
        starts = np.cumsum(scored_counts) - scored_counts
        for batch, query_idx, cells, _ in self._choices(visits):
            queries = scoring.prepared(to_matrix(batch["embedding"], self.width))
            candidate_counts, lengths = (
                np.bincount(query_idx, counts[cells], len(batch)).astype(int)
                for counts in (cell_sizes, scored_counts)
            )
            for chunk in _batch_rows_by_length(lengths):
                probed_cells = cells[np.isin(query_idx, chunk)]
                query_rows = np.repeat(chunk, lengths[chunk])
                member_rows = rows_by_cell[
                    _concat_ranges(starts[probed_cells], scored_counts[probed_cells])
                ]
                scores = matrices.map_row_pairs(
                    scoring.values, queries, vectors, query_rows, member_rows
                )
                top_idx = _segmented_top_k(
                    costs := scoring.costs(scores), ids[member_rows], lengths[chunk], k
                )
                fields = [
                    costs[top_idx],
                    ids[member_rows[top_idx]],
                    scores[top_idx],
                    self.names[member_cells[member_rows[top_idx]]],
                ]
                hits = pa.StructArray.from_arrays(
                    fields, ["cost", "product_id", "value", "cell"]
                )
                columns = [
                    batch["asker"].take(chunk),
                    candidate_counts[chunk],
                    to_lists(hits, np.minimum(lengths[chunk], k)),
                ]
                yield pa.record_batch(columns, ["asker", "candidates", "hits"])

    def _choices(
        self, visits: pa.Table
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of queries with (query index, cell index, squared distance) arrays for their probed cells."""
        for sorted_batch in _iter_sorted_batches(
            visits, pc.list_element(visits["districts"], 0)
        ):
            query_idx, _, counts = self._stops(sorted_batch)
            for batch in map(
                sorted_batch.take,
                _batch_rows_by_length(np.bincount(query_idx, counts).astype(int)),
            ):
                cells, distances = self._visited_cells(batch)
                probed = np.nonzero(
                    self.probing.choose(
                        distances, self.spreads[cells], self.sizes[cells]
                    )
                )
                yield batch, probed[0], cells[probed], distances[probed]

    def _stops(
        self, visits: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, first cell index, cell count) arrays for the probed shards that have cells."""
        shard_ids = np.asarray(visits["districts"].flatten())
        starts, ends = (
            np.searchsorted(self.districts, shard_ids, side)
            for side in ("left", "right")
        )
        has_cells = ends > starts
        return (
            matrices.element_rows(visits["districts"])[has_cells],
            starts[has_cells],
            (ends - starts)[has_cells],
        )

    def _visited_cells(self, visits: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return two padded matrices with a row per query: the cells in its shards and its squared distances to them."""
        queries, (query_idx, starts, counts) = to_matrix(
            visits["embedding"], self.width
        ), self._stops(visits)
        col_offsets = np.cumsum(counts) - counts
        col_offsets -= col_offsets[np.searchsorted(query_idx, query_idx)]
        shape = len(visits), (col_offsets + counts).max()
        cells = np.full(shape, len(self.names)).ravel()
        distances = np.zeros(shape).ravel()
        for start, probe_idx in rows_by_value(starts):
            cell_offsets = np.arange(counts[probe_idx[0]])
            shard_slice = slice(start, start + counts[probe_idx[0]])
            flat_idx = (query_idx[probe_idx] * shape[1] + col_offsets[probe_idx])[
                :, None
            ] + cell_offsets
            cells[flat_idx] = start + cell_offsets
            distances[flat_idx] = _squared_distances(
                queries[query_idx[probe_idx]],
                self.centres[shard_slice],
                self.centre_squares[shard_slice],
            )
        return cells.reshape(shape), distances.reshape(shape)


def _search_shards(
    visits: pa.Table, members: pa.Table, scoring: ScoringConfig, k: int
) -> Iterator[pa.RecordBatch]:
    """Search by matrix multiplication when each shard is a single large cell, so no cell selection is needed."""
    sizes = np.bincount(
        members["cell"],
        minlength=pc.max(pc.list_flatten(visits["districts"])).as_py() + 1,
    )
    products = members.rename_columns({"cell": "group"})
    for batch in _iter_sorted_batches(visits, pc.list_element(visits["districts"], 0)):
        queries = pa.table(
            {
                "visit": np.arange(len(batch)),
                "embedding": batch["embedding"],
                "groups": batch["districts"],
            }
        )
        if result_batches := list(
            search_batches(
                queries,
                _iter_sorted_batches(products, products["group"]),
                scoring,
                k,
                ["group"],
            )
        ):
            results = pa.concat_batches(result_batches).rename_columns(
                {scoring.column: "value", "group": "cell"}
            )
            hits = results.select(
                ["cost", "product_id", "value", "cell"]
            ).to_struct_array()
            candidate_counts = np.bincount(
                matrices.element_rows(batch["districts"]),
                sizes[batch["districts"].flatten()],
            )
            hits_by_query = to_lists(
                hits, np.bincount(results["visit"], minlength=len(batch))
            )
            yield pa.record_batch(
                {
                    "asker": batch["asker"],
                    "candidates": candidate_counts.astype(int),
                    "hits": hits_by_query,
                }
            )


def _iter_sorted_batches(
    table: pa.Table, sort_keys: pa.ChunkedArray
) -> Iterator[pa.RecordBatch]:
    [combined], order = table.combine_chunks().to_batches(), np.argsort(sort_keys)
    return (
        combined.take(order[chunk])
        for chunk in chunk_slices(len(order), _ROWS_PER_BATCH)
    )


def _squared_distances(
    queries: np.ndarray, centroids: np.ndarray, centroid_sq_norms: np.ndarray
) -> np.ndarray:
    return np.maximum(
        squared_row_norms(queries)[:, None]
        + centroid_sq_norms
        - 2 * queries @ centroids.T,
        0,
    )


def _nearest_merge_pairs(
    centroids: np.ndarray, sizes: np.ndarray, max_rows: int
) -> list[tuple[int, int]]:
    """Pair each cluster with the nearest it can merge with within ``max_rows``; return the closer half of the pairs."""
    min_distances = np.zeros(len(sizes))
    neighbours = np.zeros(len(sizes), dtype=int)
    sq_norms = squared_row_norms(centroids)
    for chunk in chunk_slices(len(sizes), _SCORES_PER_BATCH // max(len(sizes), 1)):
        distances = _squared_distances(centroids[chunk], centroids, sq_norms)
        distances[sizes[chunk, None] + sizes > max_rows] = np.inf
        np.fill_diagonal(distances[:, chunk], np.inf)
        min_distances[chunk], neighbours[chunk] = distances.min(
            axis=1
        ), distances.argmin(axis=1)
    closest = np.argsort(min_distances, kind="stable")[
        : (np.isfinite(min_distances).sum() + 1) // 2
    ]
    return list(zip(closest, neighbours[closest]))


def _batch_rows_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of non-empty row indices, bucketed by length so each forms a small matrix with little padding."""
    non_empty = np.flatnonzero(lengths)
    for _, bucket in rows_by_value((2 * np.log2(lengths[non_empty])).astype(int)):
        rows = non_empty[bucket]
        yield from (
            rows[chunk]
            for chunk in chunk_slices(
                len(rows), _SCORES_PER_BATCH // lengths[rows].max()
            )
        )


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def _segmented_top_k(
    costs: np.ndarray, ids: np.ndarray, lengths: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` lowest costs per segment of the given ``lengths``. Ties go to the smaller id."""
    padded = np.full((len(lengths), max(lengths.max(), k)), np.inf)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = costs
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    top_idx = np.flatnonzero(
        costs <= np.partition(padded, k - 1, axis=1)[segment_ids, k - 1]
    )
    top_idx = top_idx[np.lexsort((ids[top_idx], costs[top_idx], segment_ids[top_idx]))]
    return top_idx[
        matrices.positions_in_runs(np.diff(segment_ids[top_idx], prepend=-1) != 0) < k
    ]
