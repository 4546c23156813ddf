"""Helpers for sending rows with different schemas to a task as a single table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def union_sides(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames that each have a struct column named after their key, tagging rows with a ``side`` index.

    A row's other structs hold placeholders instead of null, because Spark is very slow to transfer consecutive null
    arrays to Python. All struct fields become nullable.
    """
    schemas = {
        name: df.schema[name].dataType.toNullable() for name, df in sides.items()
    }
    placeholders = {
        name: _placeholder_value(schema).cast(schema)
        for name, schema in schemas.items()
    }
    aligned_sides = (
        df.select(
            "*",
            F.lit(index).alias("side"),
            *(placeholders[other].alias(other) for other in sides if other != name),
        )
        for index, (name, df) in enumerate(sides.items())
    )
    return reduce(DataFrame.unionByName, aligned_sides)


def split_sides(
    batches: Iterable[pa.RecordBatch], names: Sequence[str]
) -> list[pa.Table]:
    """Split ``union_sides`` output into one table per side within a task. Each batch is released once it is split."""
    chunks = {name: [] for name in names}
    for batch in batches:
        for index, name in enumerate(names):
            chunks[name].append(batch[name].filter(pc.equal(batch["side"], index)))
    return [
        pa.Table.from_struct_array(pa.concat_arrays(chunks.pop(name))) for name in names
    ]


def _placeholder_value(data_type: DataType) -> Column:
    match data_type:
        case StructType():
            return F.struct(
                *(
                    _placeholder_value(field.dataType).alias(field.name)
                    for field in data_type
                )
            )
        case ArrayType():
            return F.array().cast(data_type)
        case _:
            return F.lit(None).cast(data_type)
