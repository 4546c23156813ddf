"""The search model: an encoder and the index built with it."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.encoders import Encoder, load_encoder
from shelfscout.functions.vectors import display_distance
from shelfscout.operators.cell_tree import DEFAULT_TEXT_REACH, CellTree
from shelfscout.operators.indexing import create_index, merge_updates
from shelfscout.operators.neighbours import TOP_K, nearest
from shelfscout.operators.scoring import ScoringConfig
from shelfscout.operators.skew import fetch_details, salted_join
from shelfscout.operators.stored_vectors import StoredVectors
from shelfscout.sources.index import BASE, EmptyBuildError, VectorIndex
from shelfscout.sources.registry import ModelVersion
from shelfscout.workspace import materialize

EXACT, APPROXIMATE = "exact", "approximate"


class ProductSearch:
    """Batch search for query texts: exact over the stored ``index``, or approximate over its ``cells``."""

    def __init__(self, encoder: Encoder, index: VectorIndex, cells: CellTree):
        self.encoder = encoder
        self.index = index
        self.cells = cells

    @classmethod
    def build(
        cls, documents: DataFrame, encoder: Encoder, model_dir: str, variant: str = BASE
    ) -> ProductSearch:
        """Save ``encoder`` and an index of ``documents`` to ``model_dir``.

        The index is built with the reloaded encoder, so its embeddings are consistent with later queries.
        If ``documents`` is empty, no index is built: the model returns no hits and cannot be promoted to production.
        """
        model = cls.start(documents.sparkSession, encoder, model_dir, variant)
        model.index_all(documents)
        return model

    @classmethod
    def start(
        cls, spark: SparkSession, encoder: Encoder, model_dir: str, variant: str = BASE
    ) -> ProductSearch:
        """Save ``encoder`` to ``model_dir`` and return a model with the reloaded encoder and no index yet."""
        encoder.save(spark, f"{model_dir}/encoder")
        return cls.load(spark, model_dir, variant)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, variant: str = BASE
    ) -> ProductSearch:
        """Load the encoder and indexes from ``model_dir``."""
        index = VectorIndex(spark, f"{model_dir}/index", variant)
        cells = CellTree(spark, f"{model_dir}/cells/{variant}")
        return cls(load_encoder(spark, f"{model_dir}/encoder"), index, cells)

    @classmethod
    def load_version(cls, spark: SparkSession, version: ModelVersion) -> ProductSearch:
        """Load a registered model version."""
        return cls.load(spark, version.folder, version.variant)

    @property
    def is_complete(self) -> bool:
        return self.index.snapshot().number > 0

    @property
    def has_current_cells(self) -> bool:
        return self.cells.source == self.index.snapshot().content

    def index_all(self, documents: DataFrame) -> None:
        """Rebuild the index from ``documents``. Empty input leaves the index unchanged."""
        with suppress(EmptyBuildError):
            create_index(self.index, documents, self.encoder)

    def build_cells(self) -> None:
        """Build the approximate index from the stored vectors. Later calls to ``update`` keep it in sync."""
        snapshot = self.index.snapshot()
        vectors = StoredVectors.of(self.index.read(snapshot.number), self.encoder.width)
        self.cells.build(vectors, source=snapshot.content)

    def update(self, updates: DataFrame) -> int:
        """Apply listing upserts and deletes to both indexes and return the number of products changed."""
        had_current_cells = self.has_current_cells
        num_changed = merge_updates(self.index, updates, self.encoder)
        if num_changed and had_current_cells:
            updated_ids = materialize(updates.select("product_id").dropna().distinct())
            vectors = self.index.read().join(updated_ids, "product_id", "left_semi")
            self.cells.update(
                updated_ids, vectors, source=self.index.snapshot().content
            )
        return num_changed

    def copy_to(self, spark: SparkSession, target_dir: str) -> ProductSearch:
        """Shallow-clone the model to ``target_dir``. The clone shares index files but can be updated independently."""
        clone = self.start(spark, self.encoder, target_dir, self.index.variant)
        clone.index.copy_from(self.index)
        if self.has_current_cells:
            clone.cells.continue_from(self.cells, source=clone.index.snapshot().content)
        return clone

    def search(
        self,
        queries: DataFrame,
        k: int = TOP_K,
        metric: str = "l2sq",
        mode: str = EXACT,
    ) -> DataFrame:
        """Return the top ``k`` products per query, adding ``rank``, ``product_id`` and ``score``.

        ``queries`` must have distinct rows and a ``query`` column. The default score is the squared L2 distance,
        so lower is better. Texts the encoder cannot embed get no hits. Approximate ``mode`` also returns the
        number of ``candidates`` scored.
        """
        self.index.check_encoder(self.encoder.identity)
        scoring = ScoringConfig(self.encoder.width, metric)
        encoded = self.encoder.encode_readable(queries, "query")
        if mode == EXACT:
            hits = nearest(encoded, self.index.read(), scoring, k)
            stats_columns = []
        elif mode != APPROXIMATE:
            raise ValueError(
                f"Unknown mode '{mode}'; choose '{EXACT}' or '{APPROXIMATE}'."
            )
        elif self.has_current_cells:
            hits = self.cells.search(encoded, k, DEFAULT_TEXT_REACH, metric=metric)
            stats_columns = ["candidates"]
        else:
            raise LookupError(
                f"The index at {self.index.path} has no current cells. Build them first."
            )
        score = display_distance() if metric == "l2sq" else F.col(scoring.column)
        return hits.select(
            *queries.columns, "rank", "product_id", score.alias("score"), *stats_columns
        )

    def predict(
        self,
        requests: DataFrame,
        k: int = TOP_K,
        metric: str = "l2sq",
        with_texts: bool = True,
        mode: str = EXACT,
    ) -> DataFrame:
        """Run ``search`` once per distinct query text and join the hits back to ``requests``, which may repeat.

        ``with_texts`` adds each hit's product_name, and its indexed text as product_description.
        """
        requests = materialize(requests)
        hits = self.search(requests.select("query").distinct(), k, metric, mode)
        product_columns = ["product_id"]
        metric_columns = hits.drop("query", "rank", "product_id").columns
        if with_texts:
            texts = self.index.read().selectExpr(
                "product_id", "product_name", "product_text AS product_description"
            )
            hits = fetch_details(hits, texts, "product_id")
            product_columns = texts.columns
        return salted_join(requests, hits, "query").select(
            *requests.columns, "rank", *product_columns, *metric_columns
        )
