"""Deduplication by key, optimized for wide rows with few duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.bounded import get_broadcast_bytes, materialize_and_measure


def deduplicate_by_key(
    df: DataFrame, key: str, counted: DataFrame | None = None
) -> DataFrame:
    """Return one row per non-null ``key``, keeping the smallest by the other columns (nulls first).

    Duplicate keys are found from the key column alone, and only their rows are aggregated. If ``df`` is
    filtered on its large columns, pass the unfiltered rows as ``counted``.
    """
    non_null_rows = df.where(F.col(key).isNotNull())
    key_counts = (
        (df if counted is None else counted).select(key).dropna().groupBy(key).count()
    )
    duplicate_keys, size_bytes = materialize_and_measure(
        key_counts.where("count > 1").select(key)
    )
    if not size_bytes:
        return non_null_rows
    if size_bytes <= get_broadcast_bytes(df.sparkSession):
        duplicate_keys = F.broadcast(duplicate_keys)
    min_row = F.min(F.struct(*non_null_rows.drop(key).columns)).alias("smallest")
    deduplicated = (
        non_null_rows.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(min_row)
        .select(key, "smallest.*")
    )
    return non_null_rows.join(duplicate_keys, key, "left_anti").unionByName(
        deduplicated
    )
