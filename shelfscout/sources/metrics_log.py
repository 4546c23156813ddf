"""Append-only table of the metrics from each evaluation run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.bounded import create_local_dataframe
from shelfscout.sources import files
from shelfscout.workspace import generate_unique_id

# The logged metrics: mean cosine similarity, and its Pearson correlation with the relevance scores.
METRICS = ["cos_sim", "corr_coef"]

SCHEMA = (
    "variant string, split string, pairs bigint, metric string, metric_value double, "
    "logged_at timestamp, run_id string"
)


class MetricsLog:
    """A Parquet table partitioned by run so that runs can write concurrently."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def append(
        self,
        metrics_df: DataFrame,
        run_id: str | None = None,
        metric_columns: list[str] = METRICS,
    ) -> str:
        """Log rows with variant, pairs, the ``metric_columns`` and optionally ``split``, and return the run ID."""
        run_id = run_id or generate_unique_id()
        if "split" not in metrics_df.columns:
            metrics_df = metrics_df.withColumn("split", F.lit("all"))
        long_df = metrics_df.unpivot(
            ["variant", "split", "pairs"], metric_columns, "metric", "metric_value"
        )
        long_df.withColumn("logged_at", F.current_timestamp()).write.mode(
            "append"
        ).parquet(self._run_path(run_id))
        return run_id

    def read(self, run_id: str | None = None) -> DataFrame:
        """Return one row per metric for the given run, or for all runs. Empty until the first run is logged."""
        if not files.exists(self._spark, self._path):
            return create_local_dataframe(self._spark, SCHEMA)
        reader = self._spark.read.schema(SCHEMA).option("basePath", self._path)
        return reader.parquet(self._run_path(run_id) if run_id else self._path)

    def by_run(self) -> DataFrame:
        """Pivot the metrics into columns, with one row per run, variant and split."""
        grouped = self.read().groupBy(
            "run_id", "variant", "split", "logged_at", "pairs"
        )
        return grouped.pivot("metric", METRICS).max("metric_value")

    def _run_path(self, run_id: str) -> str:
        return f"{self._path}/run_id={run_id}"
