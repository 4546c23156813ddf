"""Assign rows to numbered, fixed-size batches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.bounded import store_and_weigh
from shelfscout.operators.ordering import SortOrder, repeat_rows, with_row_number
from shelfscout.operators.pairs import JudgedPairs
from shelfscout.operators.skew import Salting, lookup_join
from shelfscout.workspace import materialize

# Pairs per training batch.
TRAINING_BATCH_SIZE = 16


def with_batch_no(df: DataFrame, order: SortOrder, batch_size: int) -> DataFrame:
    """Add a zero-based ``batch_no`` that groups every ``batch_size`` consecutive rows in the given order."""
    if batch_size < 1:
        raise ValueError(f"A batch holds at least one row, not {batch_size}.")
    numbered = with_row_number(df, order, "position")
    return numbered.withColumn(
        "batch_no", F.expr(f"(position - 1) DIV {batch_size}")
    ).drop("position")


def shuffled_pair_batches(
    pairs: JudgedPairs, batch_size: int = TRAINING_BATCH_SIZE, seed: int = 0
) -> DataFrame:
    """Batch all text pairs in a global random order: (query_id, product_id, query, product_text, score, batch_no).

    Pairs are sorted by a hash of the seed, their content and their copy number. This spreads duplicates across
    batches and makes the result independent of row order and partitioning. Texts are replaced by surrogate keys
    during the shuffle and joined back last, except for queries that exceed the broadcast budget, which stay
    inline. Extra product columns are joined along with the product texts.
    """
    listing_hash = F.xxhash64("product_id", "product_text")
    row_id = F.monotonically_increasing_id()
    products = materialize(
        pairs.products.withColumns({"listing": listing_hash, "listing_no": row_id})
    )
    queries, can_broadcast = store_and_weigh(
        pairs.queries.withColumn("query_no", row_id)
    )
    listing_keys = products.select(
        "product_id", "listing", "listing_no", F.col("weight").alias("product_rows")
    )
    with_listings = replace(pairs.salting, hot_in_left=None).join(
        _count_distinct_pairs(pairs), listing_keys
    )

    hash_columns = ["listing", "product_id", "query_id", "query", "score"]
    copies = F.expr("count * product_rows * weight AS copies")
    counted = lookup_join(with_listings, queries, "query_id").select(
        *hash_columns, "listing_no", "query_no", copies
    )
    repeated = repeat_rows(materialize(counted), "copies", "copy_no")
    sort_key = F.xxhash64(F.lit(seed), *hash_columns, "copy_no").alias("lot")
    query_columns = ["query_no"] if can_broadcast else ["query_id", "query"]
    batched = with_batch_no(
        repeated.select(sort_key, "listing_no", *query_columns, "score"),
        ["lot"],
        batch_size,
    )

    joined = Salting.measure("listing_no", batched).join(batched.drop("lot"), products)
    if can_broadcast:
        joined = joined.join(F.broadcast(queries), "query_no")
    extra_columns = pairs.products.drop("product_id", "product_text", "weight").columns
    return joined.select(
        "query_id",
        "product_id",
        "query",
        "product_text",
        "score",
        "batch_no",
        *extra_columns,
    )


def _count_distinct_pairs(pairs: JudgedPairs) -> DataFrame:
    """Return each distinct (product_id, query_id, score) with its ``count``.

    The window count shares its shuffle and sort with the downstream join on product_id. A hot key would skew that
    shuffle onto one task, so if there are any, a ``groupBy`` with its own shuffle is used instead.
    """
    key_columns = ["product_id", "query_id", "score"]
    if pairs.salting.hot_in_left is not None or pairs.salting.hot_in_right is not None:
        return pairs.pairs.groupBy(*key_columns).count()
    window = Window.partitionBy(*key_columns).orderBy("score")
    count = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    by_product = pairs.pairs.select(*key_columns).repartition("product_id")
    counted = by_product.withColumns(
        {"count": count, "place": F.row_number().over(window)}
    )
    return counted.where("place = 1").drop("place")
