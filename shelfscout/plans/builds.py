"""End-to-end pipelines that build and register a search model. The output directory is the ``Releases`` root."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.bounded import create_local_dataframe
from shelfscout.encoders import Encoder, SentenceModelEncoder, TokenVectorEncoder
from shelfscout.functions.vectors import is_nonzero
from shelfscout.model import ProductSearch
from shelfscout.operators import catalog
from shelfscout.operators.evaluation import agreement_by_encoder
from shelfscout.operators.ingest import RawDataset
from shelfscout.plans import inputs
from shelfscout.releases import Releases
from shelfscout.sources.index import BASE, TUNED
from shelfscout.sources.registry import ModelVersion
from shelfscout.sources.segments import total_rows
from shelfscout.sources.tables import load_table, load_tables
from shelfscout.tuning.descent import MAX_STEPS, TOLERANCE, StoppingCriteria
from shelfscout.tuning.sentence_head import fine_tune
from shelfscout.tuning.token_vectors import tune_encoder
from shelfscout.workspace import materialize, resolve_output_dir


def base_search_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the base model from the raw ``feed_lines`` using the base token vectors, and promote it to production."""
    lines = load_table(spark, data_dir, "feed_lines")
    encoder = inputs.load_token_encoder(spark, data_dir)
    return build_base_model(lines, encoder, resolve_output_dir(spark, output_dir))


def tuned_search_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_steps: int = MAX_STEPS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fine-tune the base token vectors on the stored tables, and promote the tuned model to production."""
    encoder = inputs.load_token_encoder(spark, data_dir)
    home = resolve_output_dir(spark, output_dir)
    return build_tuned_model(
        spark, data_dir, encoder, home, stopping=StoppingCriteria(most_steps, tolerance)
    )


def index_model_swap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    probe: str = "navy velvet couch",
) -> DataFrame:
    """Release a model built with the base encoder, then replace it with one built with the alternative encoder.

    Returns one row per registered version with its stage, index statistics and top hit for the
    ``probe`` query, which shows that archived versions can still be searched.
    """
    release_manager = Releases(spark, resolve_output_dir(spark, output_dir))
    documents = inputs.documents(spark, data_dir)
    for encoder in inputs.load_token_encoders(spark, data_dir).values():
        release_manager.release(documents, encoder)
    return reduce(
        DataFrame.unionByName,
        (
            _describe_version(spark, version, probe)
            for version in release_manager.registry.versions()
        ),
    )


def build_base_model(
    lines: DataFrame, encoder: Encoder, home: str, judged_only: bool = False
) -> DataFrame:
    """Ingest the raw feed ``lines``, build the index, then evaluate, log and register the model.

    ``judged_only`` excludes unjudged products from the index. Returns one row with the document count, the graded
    pair count and the logged metrics. A model without documents is not promoted.
    """
    spark = lines.sparkSession
    tables_dir = f"{home}/tables"
    RawDataset(lines).store(tables_dir)
    metrics = agreement_by_encoder(
        inputs.load_text_pairs(spark, tables_dir), {BASE: encoder}
    )
    release_metrics = _release_model(
        home,
        BASE,
        encoder,
        metrics.withColumnRenamed("encoder", "variant"),
        tables_dir,
        judged_only,
    )
    return release_metrics.select(
        "variant", "documents", "pairs", "cos_sim", "corr_coef"
    )


def build_tuned_model(
    spark: SparkSession,
    tables_dir: str,
    base: Encoder,
    home: str,
    judged_only: bool = False,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> DataFrame:
    """Fine-tune the ``base`` encoder on the stored tables, build the index, then evaluate, log and register the model.

    Token vectors are trained until the ``stopping`` criteria are met; a sentence model is trained for one epoch.
    Returns one row with the metrics before and after tuning. These are computed on the training pairs, so they show
    that tuning took effect, not how well the model generalizes to unseen queries.
    """
    if isinstance(base, TokenVectorEncoder):
        tuning_result = tune_encoder(
            base, inputs.load_text_pairs(spark, tables_dir), stopping
        )
    elif isinstance(base, SentenceModelEncoder):
        tuning_result = fine_tune(base, inputs.load_text_pairs(spark, tables_dir))
    else:
        raise ValueError(f"A {base.kind} encoder has no weights to tune.")
    metrics = _release_model(
        home,
        TUNED,
        tuning_result.encoder,
        tuning_result.figures(),
        tables_dir,
        judged_only,
    )
    metric_cols = [
        F.max(F.when(F.col("variant") == variant, F.col(name))).alias(
            f"{variant}_{name}"
        )
        for variant in (BASE, TUNED)
        for name in ("cos_sim", "corr_coef", "loss")
    ]
    return (
        metrics.groupBy("pairs", "documents")
        .agg(*metric_cols)
        .select(F.lit(TUNED).alias("variant"), "*")
    )


def _release_model(
    home: str,
    variant: str,
    encoder: Encoder,
    metrics: DataFrame,
    tables_dir: str,
    judged_only: bool,
) -> DataFrame:
    """Release the model, log the metrics for ``variant``, and return all ``metrics`` with the document count added."""
    spark = metrics.sparkSession
    metrics = materialize(metrics)
    documents = inputs.documents(spark, tables_dir)
    release_manager = Releases(spark, home, variant)
    if judged_only:
        queries, judgments = load_tables(
            spark, tables_dir, "search_queries", "judgments"
        )
        documents = catalog.with_judgment_counts(documents, queries, judgments).where(
            "judged"
        )
    release = release_manager.release(
        documents, encoder, metrics.where(F.col("variant") == variant), judged_only
    )
    num_documents = total_rows(
        release_manager.load(release.version).index.snapshot().documents
    )
    return metrics.withColumn("documents", F.lit(num_documents).cast("bigint"))


def _describe_version(
    spark: SparkSession, version: ModelVersion, probe: str
) -> DataFrame:
    model = ProductSearch.load_version(spark, version)
    top_hit = model.search(
        create_local_dataframe(spark, "query string", {"query": [probe]}), k=1
    )
    index_stats = model.index.read().agg(
        F.max(F.size("embedding")).alias("width"),
        F.count("*").alias("documents"),
        F.count_if(~is_nonzero("embedding")).alias("zero_vectors"),
    )
    return index_stats.select(
        F.lit(version.version).alias("version"),
        F.lit(version.stage).alias("stage"),
        "*",
        top_hit.select("product_id").scalar().alias("top_product_id"),
    )
