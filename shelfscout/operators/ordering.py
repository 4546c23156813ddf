"""Compute ranks and running totals without sorting an entire group or table in a single task.

Rows are range-partitioned by sort order into slices, identified by the ``slice`` column. A row's running
total is its running total within the slice plus the totals of all preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.bounded import (
    broadcast_if_few_rows,
    broadcast_if_small,
    get_hot_key_rows,
    get_shuffle_partitions,
)
from shelfscout.workspace import materialize

SortOrder = Sequence[str | Column]


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: SortOrder, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group in the given order, ranked from 1.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows for a hot key.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.where(F.col(rank) <= k)


def with_row_number(
    df: DataFrame, order: SortOrder, name: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number in the given order, per group or across the whole table."""
    numbered = sort_into_slices(df, *group, *order).withColumnRenamed("row_no", name)
    sizes = numbered.groupBy(*group, "slice").agg(
        F.count("*").alias("amount"), F.max(name).alias("last_count")
    )
    return _continued_over_slices(numbered, sizes, name, group).drop(
        "slice", f"{name}_total"
    )


def sort_into_slices(df: DataFrame, *order: str | Column) -> DataFrame:
    """Sort rows into similarly sized range partitions (``slice``), with consecutive ``row_no`` values in each.

    Both columns are materialized, so later steps do not depend on physical partitioning. ``df`` is materialized
    first because Spark scans it twice: once to sample range boundaries and once to repartition.
    """
    sorted_df = materialize(df).repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {"slice": F.spark_partition_id(), "row_no": F.monotonically_increasing_id()}
        )
    )


def hash_slice_id(df: DataFrame, hash_column: str) -> Column:
    """Derive order-preserving slice ids from 64-bit hashes. Hashes are uniformly distributed, so no sort is needed."""
    num_slices = get_shuffle_partitions(df.sparkSession)
    return F.shiftright(F.shiftright(hash_column, 32) * num_slices, 32).cast("int")


def number_sorted_rows(
    rows: DataFrame, name: str, group: Sequence[str] = ()
) -> DataFrame:
    """Number any subset of ``sort_into_slices`` output from 1 per group, and add the group size as ``<name>_total``."""
    return running_total(rows, ["row_no"], F.lit(1), name, group)


def running_total(
    sliced_df: DataFrame,
    order: SortOrder,
    amount: Column,
    name: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Compute the cumulative sum of an integer ``amount`` within each ``group``, ordered by (slice, order).

    Column ``name`` holds the sum up to and including the current row, and ``<name>_total`` holds the group total.
    The number of slices must scale with cluster size, not data size.
    """
    window = (
        Window.partitionBy("slice", *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sizes = sliced_df.groupBy(*group, "slice").agg(
        F.sum(amount).alias("amount"), F.sum(amount).alias("last_count")
    )
    return _continued_over_slices(
        sliced_df.withColumn(name, F.sum(amount).over(window)), sizes, name, group
    )


def repeat_rows(df: DataFrame, count_column: str, name: str) -> DataFrame:
    """Replicate each row by its value in ``count_column``, adding a 0-based copy index as ``name``.

    Very large counts are split into chunks that are exploded in separate tasks. ``df`` is scanned twice.
    """
    chunk_size = get_hot_key_rows(df.sparkSession)
    is_hot = F.col(count_column) > chunk_size
    last_index = F.col(count_column) - 1
    regular_rows = df.where(~is_hot).withColumn("run_start", F.lit(0))
    hot_chunks = df.where(is_hot).withColumn(
        "run_start", F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
    )
    copy_indices = F.sequence(
        "run_start", F.least(F.col("run_start") + (chunk_size - 1), last_index)
    )
    chunks = regular_rows.unionByName(hot_chunks.repartition(*hot_chunks.columns))
    return chunks.withColumn(name, F.explode(copy_indices)).drop(
        "run_start", count_column
    )


def _continued_over_slices(
    counted: DataFrame, sizes: DataFrame, name: str, group: Sequence[str]
) -> DataFrame:
    """Offset each slice's local count so that its ``last_count`` equals the cumulative total through that slice.

    The windows process only one row per slice. The join key is a struct, which makes the join null-safe.
    """
    group_window = Window.partitionBy(*group)
    join_key = F.struct(*group, "slice").alias("group_slice")
    offset = F.sum("amount").over(group_window.orderBy("slice")) - F.col("last_count")
    offsets = sizes.select(
        join_key,
        offset.alias("shift"),
        F.sum("amount").over(group_window).alias("group_total"),
    )
    offsets = (
        broadcast_if_small(offsets)
        if group
        else broadcast_if_few_rows(offsets, get_shuffle_partitions(sizes.sparkSession))
    )
    adjusted = (
        counted.select("*", join_key)
        .join(offsets, "group_slice")
        .withColumn(name, F.col(name) + F.col("shift"))
    )
    return adjusted.select(
        *counted.columns, F.col("group_total").alias(f"{name}_total")
    )
