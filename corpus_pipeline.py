"""Build training sequences from raw documents: quality filtering, near-deduplication, source mixing and packing.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscout.llm import jobs
from shelfscout.llm.jaccard_join import drop_near_duplicates
from shelfscout.llm.mixing import Mix, assign_round_robin_weights
from shelfscout.llm.quality import QualityModel
from shelfscout.sources import files
from shelfscout.sources.ledger import CommitLog
from shelfscout.sources.tables import publish_table, load_published_table
from shelfscout.workspace import resolve_output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop every document it rejects."""
    return QualityModel.train(docs, jobs.quality_labels(spark, sf_dir)).accepted(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest doc_id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their doc_id."""
    sizes = jobs.word_sizes(docs)
    return Mix.plan(
        sizes, assign_round_robin_weights(sizes, jobs.SOURCE_WEIGHTS)
    ).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including repeated rows, a position in a 2,048-token sequence."""
    return jobs.build_packing_layout(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents table. Each stage's output is written as Parquet and read back.

    Rerunning with the same ``output_dir`` writes new table versions. With ``resume``, stages completed by the
    previous run are skipped, and ValueError is raised if that run used a different input directory.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    run_dir = resolve_output_dir(spark, output_dir)
    progress_log = CommitLog(spark, f"{run_dir}/progress")
    corpus_path = files.qualify_path(spark, sf_dir)
    completed = []
    if resume and progress_log.last_number():
        last_run = progress_log.newest()
        if last_run["corpus"] != corpus_path:
            raise ValueError(
                f"The last run in {run_dir} read {last_run['corpus']}, not {corpus_path}."
            )
        completed = last_run["finished"]
    else:
        progress_log.append({"corpus": corpus_path, "finished": completed})
    for name, stage in STAGES:
        if name in completed:
            docs = load_published_table(spark, run_dir, name)
        else:
            docs = publish_table(stage(spark, docs, sf_dir), run_dir, name)
            completed.append(name)
            progress_log.append({"corpus": corpus_path, "finished": completed})
    return docs
