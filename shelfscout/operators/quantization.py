"""A compressed vector index using product quantization (Jégou, Douze and Schmid, 2011).

Each vector is split into subvectors, and each subvector is stored as the one-byte index of its nearest codeword.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout import matrices
from shelfscout.bounded import create_local_dataframe
from shelfscout.matrices import Lists, squared_row_norms, to_matrix, to_vectors
from shelfscout.operators import clustering
from shelfscout.operators.clustering import LAYOUT_TOLERANCE
from shelfscout.operators.neighbours import TOP_K, nearest
from shelfscout.operators.ordering import top_k_per_group
from shelfscout.operators.pairs import JudgedPairs, PairBatch
from shelfscout.operators.scoring import VectorReader, ScoringConfig
from shelfscout.operators.skew import Salting
from shelfscout.operators.stored_vectors import StoredVectors
from shelfscout.sources.ledger import CommitLog
from shelfscout.sources.segments import SegmentFolder
from shelfscout.workspace import materialize

CODE_BYTES = 16
CODEWORDS = 256

# The default shortlist holds this fraction of the products, with a minimum of STRETCH_LENGTH candidates.
SHORTLIST_FRACTION = 0.01
STRETCH_LENGTH = 100

_CODEBOOKS_SCHEMA = "piece int, codewords array<double>"
_CODES_SCHEMA = "product_id bigint, code binary"


class CompressedIndex:
    """A product quantization index: shared codebooks, and a code of one byte per subspace for each product."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._codebooks = SegmentFolder(spark, f"{path}/codebooks", _CODEBOOKS_SCHEMA)
        self._codes = SegmentFolder(spark, f"{path}/codes", _CODES_SCHEMA)
        self._builds = CommitLog(spark, f"{path}/builds")

    def build(
        self,
        vectors: StoredVectors,
        num_subspaces: int = CODE_BYTES,
        tolerance: float = LAYOUT_TOLERANCE,
        seed: int = 0,
    ) -> None:
        """Fit the codebooks until an iteration improves by at most ``tolerance``, then write them and the codes."""
        if vectors.width % num_subspaces:
            raise ValueError(
                f"{vectors.width} elements cannot be cut into {num_subspaces} equal pieces."
            )
        codebooks = _fit_codebooks(vectors, num_subspaces, tolerance, seed)

        def encode(matrix: np.ndarray) -> dict[str, pa.Array]:
            codes = _map_subspaces(
                clustering.nearest_points, codebooks, matrix
            ).T.astype(np.uint8, order="C")
            packed = pa.Array.from_buffers(
                pa.binary(num_subspaces), len(codes), [None, pa.py_buffer(codes)]
            )
            return {"code": packed.cast(pa.binary())}

        columns = {
            "piece": range(num_subspaces),
            "codewords": to_vectors(codebooks.reshape(num_subspaces, -1)),
        }
        self._builds.append(
            {
                "width": vectors.width,
                "codebooks": self._codebooks.write(
                    create_local_dataframe(self._spark, _CODEBOOKS_SCHEMA, columns)
                ),
                "codes": self._codes.write(vectors.select(encode, "code binary")),
            }
        )

    def codes(self) -> DataFrame:
        """Return the (product_id, code) rows of the latest build."""
        return self._codes.read([self._builds.newest()["codes"]]).drop("segment")

    def search(
        self,
        queries: DataFrame,
        vectors: DataFrame,
        k: int = TOP_K,
        shortlist_size: int | None = None,
    ) -> DataFrame:
        """Shortlist candidates per (query_id, embedding) using the codes, then rerank with the full ``vectors``.

        Neighbours get denser as the catalogue grows, so the default shortlist size scales with it. The shortlist is
        never collected or sorted as a whole: products are hashed into buckets, and each contributes its top candidates.
        """
        build = self._builds.newest()
        width = build["width"]
        num_products = build["codes"]["rows"]
        shortlist_size = max(
            k,
            shortlist_size
            or max(STRETCH_LENGTH, int(SHORTLIST_FRACTION * num_products)),
        )
        num_buckets = max(shortlist_size // max(STRETCH_LENGTH, k), 1)
        bucketed_codes = self.codes().selectExpr(
            "product_id",
            "code AS embedding",
            f"pmod(hash(product_id), {num_buckets}) `group`",
        )
        replicated_queries = queries.selectExpr(
            "query_id", "embedding", f"explode(sequence(0, {num_buckets - 1})) AS hand"
        )
        scoring = ScoringConfig(width, read=self._code_reader(build))
        candidates = nearest(
            replicated_queries.withColumn("groups", F.array("hand")),
            bucketed_codes,
            scoring,
            shortlist_size // num_buckets,
        )
        candidates = materialize(candidates.select("query_id", "product_id"))

        def compute_distances(batch: PairBatch) -> dict[str, np.ndarray]:
            sides = [side.astype(np.float64) for side in batch.vectors(width)]
            return {
                "distance": matrices.map_row_pairs(
                    scoring.values, *sides, batch.query_rows, batch.product_rows
                )
            }

        pairs = JudgedPairs(
            candidates, queries, vectors, Salting.measure("product_id", candidates)
        )
        rescored = pairs.with_columns(compute_distances, "distance double")
        hits = top_k_per_group(rescored, ["query_id"], ["distance", "product_id"], k)
        candidate_counts = candidates.groupBy("query_id").agg(
            F.count("*").alias("candidates")
        )
        return hits.join(candidate_counts, "query_id").select(
            "query_id", "rank", "product_id", "distance", "candidates"
        )

    def _code_reader(
        self, build: dict
    ) -> Callable[[Lists, int], tuple[np.ndarray, VectorReader]]:
        table = self._codebooks.read([build["codebooks"]]).toArrow().sort_by("piece")
        width, num_subspaces = build["width"], len(table)
        codewords = to_matrix(
            table["codewords"], CODEWORDS * width // num_subspaces
        ).reshape(num_subspaces * CODEWORDS, -1)

        def decode(codes: pa.Array) -> np.ndarray:
            packed = codes.cast(pa.binary(num_subspaces))
            indices = np.frombuffer(
                packed.buffers()[1],
                np.uint8,
                len(codes) * num_subspaces,
                packed.offset * num_subspaces,
            )
            return codewords.take(
                indices.reshape(-1, num_subspaces)
                + CODEWORDS * np.arange(num_subspaces),
                0,
            ).reshape(-1, width)

        return lambda embeddings, _: (
            matrices.to_matrix_or_zeros(embeddings, width),
            decode,
        )


def _fit_codebooks(
    vectors: StoredVectors, num_subspaces: int, tolerance: float, seed: int
) -> np.ndarray:
    """Run k-means on all subspaces at once, starting from a random sample; return shape (subspace, codeword, dim)."""
    initial_centroids = np.resize(
        vectors.lowest(CODEWORDS, partial(clustering.lots, seed=seed)),
        (CODEWORDS, vectors.width),
    )

    def compute_totals(codebooks: np.ndarray) -> np.ndarray:
        shape = (num_subspaces, CODEWORDS, vectors.width // num_subspaces + 2)
        return vectors.sum(
            partial(_map_subspaces, clustering.cluster_totals, codebooks), shape
        )

    return clustering.refine_centroids(
        np.stack(np.hsplit(initial_centroids, num_subspaces)), compute_totals, tolerance
    )[0]


def _map_subspaces(
    step: Callable[..., np.ndarray], codebooks: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    matrix = matrix.astype(np.float64, copy=False)
    dtype = matrices.select_float_dtype(
        squared_row_norms(matrix), squared_row_norms(np.hstack(codebooks))
    )
    subspaces = np.hsplit(matrix, len(codebooks))
    return np.stack(
        [
            step(subvectors, codewords, dtype)
            for subvectors, codewords in zip(subspaces, codebooks)
        ]
    )
