"""Where jobs keep working data: the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Delete a query's shuffle files when it finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def generate_unique_id() -> str:
    """Return a random ID that is unique across runs."""
    return uuid.uuid4().hex


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfscout-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/shelfscout-{generate_unique_id()}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it survives executor loss. Local DataFrames are returned unchanged."""
    get_shared_dir(df.sparkSession)
    return df if df.isLocal() else df.checkpoint()


def materialize_with_total(df: DataFrame, value_col: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and sum ``value_col`` over its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.sum(value_col).alias("total"))
    )
    return materialized_df, observation.get["total"] or 0


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to jobs started within the context, and restore the previous session config on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
