"""Read and write feed text files as a table of lines: (file_id, line_no, file_name, line_text).

Every ingest job operates on this representation, so a large file is processed in parallel across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscout.bounded import broadcast_if_small
from shelfscout.sources.delimited import FILE_KINDS, FileKind
from shelfscout.workspace import materialize

LINES_PER_EXPORTED_FILE = 1_000_000

_STEMS = "|".join(kind.file_name.removesuffix(".csv") for kind in FILE_KINDS)
_KIND_IN_PATH = rf"/({_STEMS})[^/]*\.csv[^/]*(/[^/]+)?$"


def read_feed_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the lines of all product*.csv, query*.csv and label*.csv files under ``feed_dir``, recursively.

    Also reads compressed files and files directly inside a directory whose name matches one of these patterns.
    """
    raw_lines = with_file_metadata(spark.read.text(feed_dir, recursiveFileLookup=True))
    return number_lines(raw_lines.where(F.col("file_path").rlike(_KIND_IN_PATH)))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and input split offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(raw_lines: DataFrame, kind: FileKind | None = None) -> DataFrame:
    """Convert the output of ``with_file_metadata`` to a table of numbered lines, keeping ``file_path``.

    Lines are numbered within each input split, then offset by the line counts of the file's earlier splits.
    If ``kind`` is omitted, the file type is inferred from the path.
    """
    lines = materialize(
        raw_lines.withColumn("read_no", F.monotonically_increasing_id())
    )
    splits = lines.groupBy("file_path", "split_start").agg(
        F.count("*").alias("lines"), F.max("read_no").alias("last_read_no")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    inferred_file_name = F.concat(
        F.regexp_extract("file_path", _KIND_IN_PATH, 1), F.lit(".csv")
    )
    split_metadata = splits.withColumns(
        {
            "shift": cumulative_lines - F.col("last_read_no"),
            "file_id": F.xxhash64("file_path"),
            "file_name": F.lit(kind.file_name) if kind else inferred_file_name,
        }
    )
    joined = lines.join(
        broadcast_if_small(split_metadata), ["file_path", "split_start"]
    )
    return joined.selectExpr(
        "file_id", "read_no + shift AS line_no", "file_name", "line_text", "file_path"
    )


def export_files(
    lines: DataFrame,
    output_dir: str,
    group_by: tuple[str, ...] = (),
    lines_per_file: int = LINES_PER_EXPORTED_FILE,
) -> None:
    """Write a table of lines back to text files, partitioned by the ``group_by`` columns.

    Files with more than ``lines_per_file`` data lines are split into parts, written in parallel, that repeat the header.
    """
    parts = lines.selectExpr(
        *group_by,
        "file_id",
        f"greatest(line_no - 2, 0) DIV {lines_per_file} AS part",
        "line_no",
        "line_text",
    )
    later_parts = parts.where(
        f"part > 0 AND line_no = part * {lines_per_file} + 2"
    ).select("file_id", "part")
    repeated_headers = (
        parts.where("line_no = 1").drop("part").join(later_parts, "file_id")
    )
    partition_columns = [*group_by, "file_id", "part"]
    (
        parts.unionByName(repeated_headers)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .drop("line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*partition_columns)
        .text(output_dir)
    )
