"""Replay a stored table through a streaming job to backfill its output or test restart recovery.

Restarting a replay in the same directory resumes with the data staged by the first run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfscout.sources import files
from shelfscout.sources.delivery import export_files
from shelfscout.streaming.base import StreamJob
from shelfscout.workspace import generate_unique_id

NUM_REPLAY_BATCHES = 3


def replay_rows(
    job: StreamJob, df: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay ``df`` through ``job`` as Parquet files, in no particular order, and return the job's result."""
    spark = df.sparkSession
    batched_df = df.withColumn("arrival", F.pmod(F.xxhash64(*df.columns), num_batches))
    _stage_once(spark, job, batched_df.write.partitionBy("arrival").parquet)
    return _replay(spark, job, spark.readStream.format("parquet").schema(df.schema))


def replay_files(
    job: StreamJob, lines_df: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay ``lines_df`` through ``job`` as the original text files and return the job's result."""
    spark = lines_df.sparkSession
    batched_df = lines_df.withColumn("arrival", F.pmod("file_id", F.lit(num_batches)))
    _stage_once(
        spark,
        job,
        lambda folder: export_files(batched_df, folder, group_by=("arrival",)),
    )
    return _replay(spark, job, spark.readStream.format("text"))


def _stage_once(
    spark: SparkSession, job: StreamJob, write_fn: Callable[[str], None]
) -> None:
    if not files.exists(spark, _staging_dir(job)):
        write_fn(temp_dir := f"{job.folder}/_draft-{generate_unique_id()}")
        files.move(spark, temp_dir, _staging_dir(job))


def _replay(spark: SparkSession, job: StreamJob, reader: DataStreamReader) -> DataFrame:
    """Move staged batches into the input directory one at a time, restarting the job before the last batch."""
    batch_dirs = [
        name
        for name in files.list_names(spark, _staging_dir(job))
        if name.startswith("arrival=")
    ]
    files.make_folder(spark, _input_dir(job))
    for run_batch_dirs in (
        (batch_dirs[:-1], batch_dirs[-1:]) if len(batch_dirs) > 1 else [batch_dirs]
    ):
        query = job.start(reader.load(_input_dir(job), recursiveFileLookup=True))
        try:
            for name in run_batch_dirs:
                files.move(
                    spark, f"{_staging_dir(job)}/{name}", f"{_input_dir(job)}/{name}"
                )
                query.processAllAvailable()
        finally:
            query.stop()
    return job.result()


def _staging_dir(job: StreamJob) -> str:
    return f"{job.folder}/waiting"


def _input_dir(job: StreamJob) -> str:
    return f"{job.folder}/inbox"
