"""Ingest raw input lines into tables and reconcile input and output counts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.bounded import broadcast_if_few_rows
from shelfscout.functions.grades import label_score
from shelfscout.sources.delimited import (
    FILE_KINDS,
    LABELS,
    FileKind,
    fault,
    parse_records,
    with_fields,
)
from shelfscout.sources.multiline import merge_multiline_records
from shelfscout.sources.tables import publish_table, store_table
from shelfscout.workspace import materialize_with_total

logger = logging.getLogger(__name__)

_HAS_CONTENT = r"line_text RLIKE r'\S'"
_LINES_PER_RUN = 1000


class RawDataset:
    """Header-validated files of the given ``kinds``, backed by a DataFrame of raw lines.

    Fields are parsed by position, so a file whose first line does not exactly match the expected header
    could put values in the wrong columns. Such files are rejected entirely and reported.
    """

    def __init__(self, lines: DataFrame, kinds: Sequence[FileKind] = FILE_KINDS):
        self._kinds = kinds
        self._lines = lines.where(
            F.col("file_name").isin([kind.file_name for kind in kinds])
        )
        is_header = (F.col("line_no") == 1) & (
            F.col("line_text") == self._by_kind(lambda kind: kind.header)
        )
        files = self._lines.groupBy(*lines.drop("line_no", "line_text").columns).agg(
            F.bool_or(is_header).alias("accepted"),
            F.expr(f"count_if(line_no > 1 AND {_HAS_CONTENT}) AS data_lines"),
        )
        self.files, num_rejected = materialize_with_total(
            files, F.expr("int(NOT accepted)")
        )
        self.refused = self.files.where("NOT accepted").drop("accepted")
        self._refused_ids = broadcast_if_few_rows(
            self.refused.select("file_id"), num_rejected
        )
        if num_rejected:
            logger.warning("Refused %d file(s) with a wrong header", num_rejected)

    def records(self, kind: FileKind, multiline: bool = False) -> DataFrame:
        """Parse the accepted files into typed rows with source location and ``fault``, keeping malformed records.

        With ``multiline``, a quoted field may span several lines. Label rows also get a ``label_score`` column.
        """
        lines = self._lines.where(F.col("file_name") == kind.file_name).where(
            "line_no > 1"
        )
        lines = lines.join(self._refused_ids, "file_id", "left_anti")
        if multiline:
            lines = merge_multiline_records(lines).where("line_text != ''")
        else:
            lines = self._on_all_cores(lines.where(_HAS_CONTENT))
        parsed = parse_records(lines, kind)
        return (
            parsed.withColumn("label_score", label_score())
            if kind == LABELS
            else parsed
        )

    def store(self, data_dir: str, multiline: bool = False) -> dict[str, DataFrame]:
        """Overwrite one Parquet table per kind in ``data_dir`` and return the reloaded tables, keyed by name.

        Rejected files are listed in a ``refused_files`` table in the same directory.
        """
        publish_table(self.refused, data_dir, "refused_files")
        return {
            kind.table: store_table(
                self.records(kind, multiline), data_dir, kind.table, overwrite=True
            )
            for kind in self._kinds
        }

    def account(self, stored_tables: dict[str, DataFrame]) -> DataFrame:
        """Reconcile each file's input line count with its row counts in ``stored_tables``."""
        counts = reduce(
            DataFrame.unionByName, map(_count_stored_rows, stored_tables.values())
        )
        return self.files.join(counts, "file_id", "left").fillna(0)

    def faulty_lines(self) -> DataFrame:
        """Validate each line independently against its schema and return the invalid ones with a ``reason``."""
        rejected_ids = self._refused_ids.withColumn("refused", F.lit(True))
        lines = with_fields(
            self._on_all_cores(self._lines.where(_HAS_CONTENT)).join(
                rejected_ids, "file_id", "left"
            )
        )
        reason = F.when(F.col("refused"), "bad_header").when(
            F.col("line_no") > 1, self._by_kind(fault)
        )
        validated = lines.select(
            "file_id", "line_no", "file_name", reason.alias("reason"), "line_text"
        )
        return validated.where("reason IS NOT NULL")

    def _on_all_cores(self, lines: DataFrame) -> DataFrame:
        """Repartition small inputs, where each kind spans only a task or two. Parsing costs more than the shuffle."""
        return (
            lines.repartition("file_id", F.expr(f"line_no DIV {_LINES_PER_RUN}"))
            if self._is_small_table
            else lines
        )

    @cached_property
    def _is_small_table(self) -> bool:
        parallelism = self._lines.sparkSession.sparkContext.defaultParallelism
        return (
            bool(self._lines.inputFiles())
            and self._lines.rdd.getNumPartitions() <= parallelism
        )

    def _by_kind(self, get_value: Callable[[FileKind], Column | str]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("file_name") == kind.file_name, get_value(kind))
                for kind in self._kinds
            )
        )


def _count_stored_rows(table: DataFrame) -> DataFrame:
    return table.groupBy("file_id").agg(
        F.count("*").alias("stored_rows"),
        F.count("fault").alias("malformed_rows"),
        F.count_if(F.isnull(table.columns[0])).alias("null_id_rows"),
        F.sum("label_score" if "label_score" in table.columns else F.lit(0.0)).alias(
            "score_sum"
        ),
    )
