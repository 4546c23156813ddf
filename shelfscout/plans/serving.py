"""Model serving jobs: incremental updates, search, gated promotion and rollback.

Each job first releases a model from the stored catalogue, then exercises one ``Releases`` operation on it.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.functions.grades import HOLDOUT, TRAIN, query_split
from shelfscout.model import APPROXIMATE
from shelfscout.operators import catalog
from shelfscout.operators.neighbours import TOP_K
from shelfscout.plans import inputs
from shelfscout.plans.indexing import DOCUMENT_COLUMNS
from shelfscout.releases import Releases
from shelfscout.sources.tables import load_table
from shelfscout.tuning.descent import MAX_STEPS, TOLERANCE, StoppingCriteria
from shelfscout.tuning.token_vectors import tune_encoder
from shelfscout.workspace import resolve_output_dir


def production_model_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release the listing updates using the current production encoder and return the documents of every version."""
    releases = Releases(spark, resolve_output_dir(spark, output_dir))
    documents = inputs.documents(spark, data_dir)
    for encoder in inputs.load_token_encoders(spark, data_dir).values():
        released = releases.release(documents, encoder)
        # Reuse the indexed documents for the next encoder to avoid recomputing them from the products table.
        documents = (
            releases.load(released.version).index.read().select(*documents.columns)
        )
    releases.update_production(load_table(spark, data_dir, "product_updates"))
    version_dfs = (
        releases.load(entry.version)
        .index.read()
        .selectExpr(
            f"{entry.version} AS version",
            f"'{entry.stage}' AS stage",
            *DOCUMENT_COLUMNS,
            "update_id",
        )
        for entry in releases.registry.versions()
    )
    return reduce(DataFrame.union, version_dfs)


def served_index_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Build an approximate index for production, merge in the listing updates, and serve all requests from it."""
    releases = Releases(spark, resolve_output_dir(spark, output_dir))
    releases.release(
        inputs.documents(spark, data_dir), inputs.load_token_encoder(spark, data_dir)
    )
    releases.load().build_cells()
    releases.update_production(load_table(spark, data_dir, "product_updates"))
    requests = catalog.distinct_requests(load_table(spark, data_dir, "search_requests"))
    return releases.load().predict(requests, k, mode=APPROXIMATE).drop("query")


def model_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    to_version: int = 1,
) -> DataFrame:
    """Release updated documents with a different encoder, roll back, and return the hits from each phase."""
    releases = Releases(spark, resolve_output_dir(spark, output_dir))
    queries = inputs.query_texts(spark, data_dir)
    documents = inputs.documents(spark, data_dir)
    encoders = inputs.load_token_encoders(spark, data_dir)

    def search_production(phase: str) -> DataFrame:
        version = F.lit(releases.registry.get().version).alias("version")
        hits = releases.load().predict(queries).withColumn("phase", F.lit(phase))
        return hits.select(
            "phase",
            "query_id",
            "query",
            "rank",
            version,
            "product_id",
            "product_name",
            "score",
        )

    releases.release(documents, encoders["base"])
    original_hits = search_production("original")
    releases.release(
        catalog.apply_updates(
            documents, load_table(spark, data_dir, "product_updates")
        ),
        encoders["alt"],
    )
    replacement_hits = search_production("replaced")
    releases.registry.promote(to_version)
    return original_hits.union(replacement_hits).union(search_production("restored"))


def model_release_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_steps: int = MAX_STEPS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Evaluate a newly tuned encoder, then the alternative encoder, against production on the holdout queries."""
    releases = Releases(spark, resolve_output_dir(spark, output_dir))
    documents = inputs.documents(spark, data_dir)
    encoders = inputs.load_token_encoders(spark, data_dir)
    pairs = inputs.load_text_pairs(spark, data_dir)
    train, holdout = (
        replace(pairs, queries=pairs.queries.where(query_split() == split))
        for split in (TRAIN, HOLDOUT)
    )

    releases.release(documents, encoders["base"])
    tuned = tune_encoder(
        encoders["base"], train, StoppingCriteria(most_steps, tolerance)
    ).encoder
    tuned_eval, alt_eval = (
        releases.challenge(candidate, holdout, documents)
        for candidate in (tuned, encoders["alt"])
    )
    stage = F.element_at(
        F.lit([entry.stage for entry in releases.registry.versions()]), F.col("version")
    )
    metrics = tuned_eval.union(alt_eval.where("variant = 'candidate'"))
    return metrics.select(
        "version", stage.alias("stage"), "pairs", "cos_sim", "corr_coef", "loss"
    )
