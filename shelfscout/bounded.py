"""Size checks applied before broadcasting data or collecting rows to the driver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from shelfscout.workspace import materialize_with_total

BROADCAST_BYTES_SETTING = "spark.shelfscout.broadcastBytes"
TASK_BYTES_SETTING = "spark.shelfscout.taskBytes"
HOT_KEY_ROWS_SETTING = "spark.shelfscout.hotKeyRows"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Anything larger is shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(128 << 20)))


def get_task_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of vector data a task receives from each side of a search."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(64 << 20)))


def get_hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at which a join key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_and_measure(
    frame: DataFrame, least_row_bytes: int = 0
) -> tuple[DataFrame, int]:
    """Materialize ``frame`` in the shared directory and return it with its estimated in-memory size in bytes.

    ``least_row_bytes`` sets a minimum row size, for rows that expand inside a task.
    """
    row_size_sql = " + ".join(
        [
            "32",
            *(
                _byte_size_sql(f"`{field.name}`", field.dataType)
                for field in frame.schema
            ),
        ]
    )
    return materialize_with_total(
        frame, F.expr(f"greatest({row_size_sql}, {least_row_bytes})")
    )


def store_and_weigh(
    frame: DataFrame, least_row_bytes: int = 0
) -> tuple[DataFrame, bool]:
    """Call ``materialize_and_measure`` and return the DataFrame and whether it is small enough to broadcast."""
    materialized_df, size_bytes = materialize_and_measure(frame, least_row_bytes)
    return materialized_df, size_bytes <= get_broadcast_bytes(frame.sparkSession)


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and add a broadcast hint if its size is within the broadcast threshold."""
    materialized_df, can_broadcast = store_and_weigh(frame)
    return F.broadcast(materialized_df) if can_broadcast else materialized_df


def broadcast_if_few_rows(frame: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a numeric DataFrame of at most ``max_rows`` rows if that many fit the threshold."""
    row_bytes = 32 + 8 * len(frame.columns)
    return (
        F.broadcast(frame)
        if max_rows * row_bytes <= get_broadcast_bytes(frame.sparkSession)
        else frame
    )


def create_local_dataframe(
    spark: SparkSession, schema: str, columns: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Create a DataFrame from small, driver-side column data, or an empty one if ``columns`` is omitted."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    table = (
        pa.table(columns, schema=arrow_schema)
        if columns
        else arrow_schema.empty_table()
    )
    return spark.createDataFrame(table, spark_schema)


def _byte_size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of ``expr`` in bytes."""
    match dtype:
        case StringType() | BinaryType():
            return f"16 + coalesce(octet_length({expr}), 0)"
        case ArrayType(elementType=NumericType()):
            return f"24 + 8L * coalesce(array_size({expr}), 0)"
        case ArrayType() | MapType():
            return _byte_size_sql(f"string({expr})", StringType())
        case StructType():
            return " + ".join(
                [
                    "16",
                    *(
                        _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
                        for field in dtype
                    ),
                ]
            )
        case _:
            return "8"
