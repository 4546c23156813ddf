"""Salted joins that spread the rows of a hot key across tasks without dropping any.

Adaptive query execution splits a partition only once it is several times the median size, and only if nothing else
in the stage relies on its partitioning. Salting the hot keys has neither restriction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.bounded import get_hot_key_rows, store_and_weigh
from shelfscout.workspace import materialize_with_total

# Caps the broadcast list of hot keys. Any other key holds under a millionth of the rows and is joined unsalted.
MAX_HOT_KEYS = 1_000_000

_SAMPLES_PER_PARTITION = 50


@dataclass(frozen=True)
class Salting:
    """The salting plan for a join on ``key``. Without hot keys it is a plain join.

    A hot key's rows are split into salt buckets, and its rows on the other side are replicated for each bucket.
    """

    key: str
    hot_in_left: DataFrame | None = None
    hot_in_right: DataFrame | None = None

    @classmethod
    def measure(
        cls, key: str, left: DataFrame, right: DataFrame | None = None
    ) -> Salting:
        """Estimate each given side's hot keys by scanning its key column. Estimation errors only affect performance."""
        hot_keys = (
            (
                None
                if side is None or _fits_single_task(side, key)
                else _estimate_hot_keys(side, key)
            )
            for side in (left, right)
        )
        return cls(key, *hot_keys)

    def apply(
        self, left: DataFrame, right: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both sides with salt columns added, and the names of those columns."""
        salt_columns = []
        if self.hot_in_left is not None:
            left, right = _add_salt(
                left, right, self.key, self.hot_in_left, f"{self.key}_left_part"
            )
            salt_columns.append(f"{self.key}_left_part")
        if self.hot_in_right is not None:
            right, left = _add_salt(
                right, left, self.key, self.hot_in_right, f"{self.key}_right_part"
            )
            salt_columns.append(f"{self.key}_right_part")
        # Force a sort-merge join: a broadcast would leave all of a hot key's buckets in the task holding its other side.
        return left, right.hint("merge") if salt_columns else right, salt_columns

    def join(
        self, left: DataFrame, right: DataFrame, *extra_keys: str, how: str = "inner"
    ) -> DataFrame:
        """Join the two sides. For non-inner joins, only the left side's hot keys may be salted."""
        left, right, salt_columns = self.apply(left, right)
        return left.join(right, [self.key, *extra_keys, *salt_columns], how).drop(
            *salt_columns
        )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting any hot keys in ``left``. It is read twice, so it should be materialized."""
    return Salting.measure(key, left).join(left, right, how=how)


def lookup_join(
    left: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, broadcasting ``lookup`` if it is small (the usual case) and salting otherwise."""
    lookup, is_small = store_and_weigh(lookup)
    if is_small:
        return left.join(F.broadcast(lookup), key, how)
    return Salting(key, _estimate_hot_keys(left, key)).join(left, lookup, how=how)


def fetch_details(hits: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Join ``hits`` to the large ``details`` table on ``key``. A small ``hits`` is broadcast to avoid a shuffle."""
    hits, is_small = store_and_weigh(hits)
    return (
        F.broadcast(hits).join(details, key)
        if is_small
        else salted_join(hits, details, key)
    )


def _fits_single_task(df: DataFrame, key: str) -> bool:
    """Check whether ``df`` has at most one partition, in which case one task can handle any of its keys."""
    return df.select(key).rdd.getNumPartitions() <= 1


def _estimate_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Estimate (key_hash, key_parts) from a sample for keys that need several tasks; return None if there are none."""
    rows_per_bucket = get_hot_key_rows(df.sparkSession)
    samples_per_bucket = min(_SAMPLES_PER_PARTITION, rows_per_bucket)
    hot_keys, num_hot_keys = materialize_with_total(
        df.select(key)
        .sample(samples_per_bucket / rows_per_bucket, seed=0)
        .groupBy(F.xxhash64(F.col(key).cast("string")).alias("key_hash"))
        .agg(F.expr(f"int(ceil(count(1) / {samples_per_bucket})) AS key_parts"))
        .where("key_parts > 1")
        .orderBy(F.desc("key_parts"))
        .limit(MAX_HOT_KEYS),
        F.lit(1),
    )
    return F.broadcast(hot_keys) if num_hot_keys else None


def _add_salt(
    skewed: DataFrame,
    replicated: DataFrame,
    key: str,
    hot_keys: DataFrame,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_column`` to both sides. The salt is 0 unless the key is hot.

    A skewed row's salt is a hash of its content and input partition id. This spreads even exact duplicates,
    and unlike a random salt it stays the same when a failed task is retried.
    """
    is_hot_key = F.xxhash64(F.col(key).cast("string")) == F.col("key_hash")
    num_buckets = F.coalesce("key_parts", F.lit(1))
    row_salt = F.when(
        num_buckets > 1,
        F.pmod(F.hash(F.spark_partition_id(), *skewed.columns), num_buckets),
    ).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return (
        skewed.join(hot_keys, is_hot_key, "left").select(
            *skewed.columns, row_salt.alias(salt_column)
        ),
        replicated.dropna(subset=[key])
        .join(hot_keys, is_hot_key, "left")
        .select(*replicated.columns, all_salts.alias(salt_column)),
    )
