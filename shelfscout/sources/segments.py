"""Immutable Parquet segments that become visible only when a commit log record references them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NotRequired, TypedDict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscout.bounded import create_local_dataframe
from shelfscout.sources import files
from shelfscout.workspace import generate_unique_id

ROWS_PER_FILE = 500_000


class Segment(TypedDict):
    """Segment metadata. ``folder`` is the base path, set only when shared with another ``SegmentFolder``."""

    name: str
    rows: int
    folder: NotRequired[str]


class SegmentFolder:
    """Reads and writes segments with a fixed schema. Failed or retried writes do not affect readers."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._rows_per_file = rows_per_file

    def write(self, df: DataFrame) -> Segment:
        """Write ``df`` as a new segment, filling missing schema columns with nulls."""
        input_columns = set(df.columns)
        cast_exprs = [
            f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS {field.name}"
            for field in StructType.fromDDL(self._schema)
        ]
        name = generate_unique_id()
        observation = Observation()
        output_df = df.selectExpr(*cast_exprs).observe(
            observation, F.expr("count(1) AS rows")
        )
        output_df.write.option("maxRecordsPerFile", self._rows_per_file).parquet(
            _path(self._folder, name)
        )
        return Segment(name=name, rows=observation.get["rows"])

    def read(self, segments: Sequence[Segment]) -> DataFrame:
        """Read ``segments``, with each row's segment name in the ``segment`` column."""
        schema = f"{self._schema}, segment string"
        if not segments:
            return create_local_dataframe(self._spark, schema)
        paths = defaultdict(list)
        for segment in segments:
            folder = segment.get("folder", self._folder)
            paths[folder].append(_path(folder, segment["name"]))
        scans = (
            self._spark.read.schema(schema)
            .option("basePath", folder)
            .parquet(*paths[folder])
            for folder in paths
        )
        return reduce(DataFrame.union, scans)

    def share(self, segments: Sequence[Segment]) -> list[Segment]:
        """Return ``segments`` with fully qualified base paths so that any ``SegmentFolder`` can read them in place."""
        folder = files.qualify_path(self._spark, self._folder)
        return [{"folder": folder} | segment for segment in segments]


def total_rows(segments: Sequence[Segment]) -> int:
    return sum(segment["rows"] for segment in segments)


def _path(folder: str, name: str) -> str:
    return f"{folder}/segment={name}"
