"""A single-level inverted file (IVF) index over predefined cells: a few trained clusters, or untrained buckets."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfscout.bounded import create_local_dataframe
from shelfscout.matrices import to_matrix, to_vectors
from shelfscout.operators.cells import Cells
from shelfscout.operators.neighbours import TOP_K, nearest
from shelfscout.operators.scoring import ScoringConfig
from shelfscout.operators.stored_vectors import StoredVectors
from shelfscout.sources.ledger import CommitLog
from shelfscout.sources.segments import Segment, SegmentFolder

_CELLS_SCHEMA = "cell int, anchor array<double>, centre array<double>, size bigint"
_VECTORS_SCHEMA = "product_id bigint, embedding array<float>, cell int, distance double"


class CellIndex:
    """Product vectors stored by cell. Each build writes new files and fully replaces the last, so no cell is stale."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._cells = SegmentFolder(spark, f"{path}/cells", _CELLS_SCHEMA)
        self._vectors = SegmentFolder(spark, f"{path}/vectors", _VECTORS_SCHEMA)
        self._builds = CommitLog(spark, f"{path}/builds")

    def build(self, vectors: StoredVectors, cells: Cells) -> None:
        """Write the vectors grouped by cell, along with the cell metadata."""
        self._store(
            vectors, replace(cells, sizes=np.zeros_like(cells.sizes)), earlier=[]
        )

    def add(self, vectors: DataFrame) -> None:
        """Append (product_id, embedding) rows to the existing cells, skipping products that are already indexed."""
        new_vectors = vectors.join(
            self.vectors().select("product_id"), "product_id", "left_anti"
        )
        cells = self.cells()
        self._store(
            StoredVectors.of(new_vectors, cells.width),
            cells,
            earlier=self._builds.newest()["vectors"],
        )

    def cells(self) -> Cells:
        build = self._builds.newest()
        table = self._cells.read([build["cells"]]).toArrow().sort_by("cell")
        anchors, centres = (
            to_matrix(table[name], build["width"]) for name in ("anchor", "centre")
        )
        return Cells(anchors, centres, np.array(table["size"]))

    def vectors(self) -> DataFrame:
        """Read the indexed vectors as (product_id, embedding, cell, distance to the cell's centre)."""
        return self._vectors.read(self._builds.newest()["vectors"]).drop("segment")

    def search(
        self,
        queries: DataFrame,
        k: int = TOP_K,
        probes: int = 1,
        min_candidates: int = 0,
    ) -> DataFrame:
        """Return the ``k`` nearest products in each query's ``probes`` nearest cells, with ``cell`` and ``candidates``.

        Additional cells are probed if those contain fewer than ``max(k, min_candidates)`` products.
        """
        cells = self.cells()
        hits = nearest(
            cells.route(queries, probes, max(min_candidates, k)),
            self.vectors().withColumnRenamed("cell", "group"),
            ScoringConfig(cells.width),
            k,
            carry=["group"],
            groups_per_district=cells.per_district(self._spark),
        )
        return hits.withColumnRenamed("group", "cell")

    def _store(
        self, vectors: StoredVectors, cells: Cells, earlier: list[Segment]
    ) -> None:
        """Write the vectors and cell metadata, then commit the build.

        Files are sorted by cell to enable row group skipping. Rebalancing splits a skewed cell across several files.
        """
        new_segment = self._vectors.write(
            cells.assign(vectors).hint("rebalance", "cell").sortWithinPartitions("cell")
        )
        cells = cells.counting(self._vectors.read([new_segment]))
        columns = {
            "cell": range(len(cells)),
            "anchor": to_vectors(cells.anchors),
            "centre": to_vectors(cells.centres),
            "size": cells.sizes,
        }
        cells_segment = self._cells.write(
            create_local_dataframe(self._spark, _CELLS_SCHEMA, columns)
        )
        self._builds.append(
            {
                "width": cells.width,
                "cells": cells_segment,
                "vectors": [*earlier, new_segment],
            }
        )
