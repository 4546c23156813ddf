"""Helpers for running SQL over stored tables and comparing results."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfscout.bounded import create_local_dataframe
from shelfscout.sources.tables import SCHEMAS, table_path


def parametrize_datasets(*fixtures: str):
    """Run a test once per named dataset fixture, passing its directory as ``data_dir``."""
    return pytest.mark.parametrize("data_dir", fixtures, indirect=True)


def frame(spark, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from row tuples. ``schema`` is a DDL string or the name of a stored table."""
    schema = SCHEMAS.get(schema, schema)
    return create_local_dataframe(
        spark,
        schema,
        dict(zip(StructType.fromDDL(schema).names, map(list, zip(*rows)))),
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, in a sort order that tolerates floating-point error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_result(actual: DataFrame, expected: pa.Table) -> None:
    table = actual.toArrow()
    assert _column_types(table) == _column_types(expected)
    assert_same_rows(collect_sorted_rows(table), collect_sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    pairs = zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key))
    assert [
        (row, expected_row)
        for row, expected_row in pairs
        if not _is_close(row, expected_row)
    ][:3] == []


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan of ``df``, including any adaptive query execution changes so far."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return get_physical_plan(df)


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is None, value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_keys, [
        f"{round(value, 5) + 0.0:.5f}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=2e-7, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
