"""Lifecycle management for a named model: release, update, champion/challenger evaluation and rollback.

The home directory can be reused across runs:

    tables/             the ingested catalogue
    models/<run id>/    the encoder and the indexes of one version
    metrics/            the metrics of every run
    registry/<model>/   the versions of each model, and which is in production

A version is fully built before it is promoted, so a failure at any point leaves production unchanged. A version
created by an update shares index files with earlier versions, so their directories must be retained.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.encoders import Encoder
from shelfscout.functions.grades import HOLDOUT
from shelfscout.model import ProductSearch
from shelfscout.operators.evaluation import agreement_by_encoder
from shelfscout.operators.pairs import JudgedPairs
from shelfscout.sources.index import BASE
from shelfscout.sources.metrics_log import METRICS, MetricsLog
from shelfscout.sources.registry import ModelRegistry, ModelVersion
from shelfscout.workspace import materialize, generate_unique_id

logger = logging.getLogger(__name__)


class Releases:
    """Manage the versions of the model ``name`` stored under ``home``."""

    def __init__(self, spark: SparkSession, home: str, name: str = BASE):
        self.registry = ModelRegistry(spark, f"{home}/registry", name)
        self.metrics = MetricsLog(spark, f"{home}/metrics")
        self._spark = spark
        self._home = home

    def load(self, version: int | None = None) -> ProductSearch:
        """Load the given model version, defaulting to the production version."""
        return ProductSearch.load_version(self._spark, self.registry.get(version))

    def release(
        self,
        documents: DataFrame,
        encoder: Encoder,
        metrics_df: DataFrame | None = None,
        judged_only: bool = False,
    ) -> ModelVersion:
        """Index ``documents`` as a new version, log ``metrics_df`` if given, and promote the version unless empty."""
        run_id = generate_unique_id()
        model = ProductSearch.build(
            documents, encoder, self._folder(run_id), self.registry.name
        )
        if metrics_df is not None:
            self.metrics.append(metrics_df, run_id)
        if not model.is_complete:
            logger.warning(
                "There is no document to index, so production stays as it was"
            )
        return self._record(run_id, judged_only, promote=model.is_complete)

    def update_production(self, updates: DataFrame) -> ModelVersion:
        """Merge listing ``updates`` into a copy of production and release it. Its encoder embeds only the updates."""
        run_id = generate_unique_id()
        production = self.registry.get()
        self.load(production.version).copy_to(self._spark, self._folder(run_id)).update(
            updates
        )
        return self._record(run_id, production.judged_only, promote=True)

    def challenge(
        self, encoder: Encoder, holdout: JudgedPairs, documents: DataFrame
    ) -> DataFrame:
        """Register ``encoder`` as a candidate and promote it only if it outperforms production on ``holdout``.

        The criterion is the correlation between cosine similarity and relevance score. Logs and returns the metrics
        of both models, each with its ``version``. ``documents`` are indexed only if the candidate scores higher.
        """
        run_id = generate_unique_id()
        production = self.registry.get()
        candidate = ProductSearch.start(
            self._spark, encoder, self._folder(run_id), self.registry.name
        )
        encoders = {
            "production": self.load(production.version).encoder,
            "candidate": candidate.encoder,
        }
        metrics_df = materialize(
            agreement_by_encoder(holdout, encoders).withColumnRenamed(
                "encoder", "variant"
            )
        )
        correlations = dict(metrics_df.select("variant", "corr_coef").collect())
        if (
            None not in correlations.values()
            and correlations["candidate"] > correlations["production"]
        ):
            candidate.index_all(documents)
        is_candidate = F.col("variant") == "candidate"
        decision = {
            "split": F.lit(HOLDOUT),
            "promoted": (is_candidate & F.lit(candidate.is_complete)).cast("double"),
        }
        self.metrics.append(
            metrics_df.withColumns(decision), run_id, [*METRICS, "loss", "promoted"]
        )
        version = self._record(
            run_id, judged_only=False, promote=candidate.is_complete
        ).version
        return metrics_df.withColumn(
            "version", F.when(is_candidate, version).otherwise(production.version)
        )

    def _record(self, run_id: str, judged_only: bool, promote: bool) -> ModelVersion:
        version = self.registry.register(
            self._folder(run_id), self.registry.name, run_id, judged_only
        )
        if promote:
            self.registry.promote(version)
        return self.registry.get(version)

    def _folder(self, run_id: str) -> str:
        return f"{self._home}/models/{run_id}"
