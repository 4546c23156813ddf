"""Version history of the indexed catalogue, and point-in-time search over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.encoders import Encoder
from shelfscout.functions.vectors import display_distance
from shelfscout.operators.catalog import filter_valid_updates
from shelfscout.operators.neighbours import TOP_K, nearest
from shelfscout.operators.ordering import top_k_per_group
from shelfscout.operators.scoring import ScoringConfig
from shelfscout.operators.skew import salted_join
from shelfscout.workspace import materialize

# Over-fetch factor: versions of changed listings to retrieve for each query text, per requested hit.
_LISTED_PER_HIT = 4


def listing_history(documents: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of indexed listings: product_id, product_text, update_id, valid_from and valid_to.

    An update is valid from its arrival until the next effective update, and is ignored if a newer change arrived first.
    valid_to is exclusive, and a null bound is open-ended. Each product's updates are sorted within hourly buckets, and
    only one row per hour enters the product-wide window, so a heavily updated product cannot overload a task.
    """
    change = F.struct(
        "changed_at",
        "update_id",
        F.when(~F.col("withdrawn"), F.col("product_text")).alias("text"),
    )
    arrivals = (
        filter_valid_updates(updates)
        .groupBy("product_id", "received_at")
        .agg(F.max(change).alias("change"))
    )
    arrivals = arrivals.selectExpr(
        "*",
        "struct(change.changed_at, change.update_id) AS age",
        "timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01', received_at) AS hour",
    )
    product_window = Window.partitionBy("product_id").orderBy("hour")
    hour_window = Window.partitionBy("product_id", "hour").orderBy("received_at")

    def max_preceding_version(window: Window):
        return F.max("age").over(window.rowsBetween(Window.unboundedPreceding, -1))

    hourly_versions = arrivals.groupBy("product_id", "hour").agg(
        F.max("age").alias("age")
    )
    hourly_versions = hourly_versions.select(
        "product_id", "hour", max_preceding_version(product_window).alias("before")
    )
    effective = materialize(
        arrivals.join(hourly_versions, ["product_id", "hour"])
        .withColumn("before", F.greatest("before", max_preceding_version(hour_window)))
        .where("before IS NULL OR age > before")
    )
    hourly_starts = effective.groupBy("product_id", "hour").agg(
        F.min("received_at").alias("start")
    )
    versions = effective.join(
        hourly_starts.withColumn("later", F.lead("start").over(product_window)),
        ["product_id", "hour"],
    ).select(
        "product_id",
        F.col("change.text").alias("product_text"),
        "change.update_id",
        F.col("received_at").alias("valid_from"),
        F.coalesce(F.lead("received_at").over(hour_window), "later").alias("valid_to"),
    )
    first_changes = hourly_starts.groupBy("product_id").agg(
        F.min("start").alias("valid_to")
    )
    initial_versions = documents.select("product_id", "product_text").join(
        first_changes, "product_id", "left"
    )
    return versions.where("product_text IS NOT NULL").unionByName(
        initial_versions, allowMissingColumns=True
    )


def replay_requests(
    requests: DataFrame, history: DataFrame, encoder: Encoder, k: int = TOP_K
) -> DataFrame:
    """Return each request's results as of its arrival time: request_id, rank, product_id, update_id and score.

    Each distinct query text is searched once against the listings that never changed, then against the versioned
    listings for a shortlist of candidates that are at least as close. A request takes the top ``k`` candidates that were
    valid when it arrived. It falls back to its own search of the versioned listings only if too few were valid and the
    shortlist may have been truncated.
    """
    requests = materialize(
        requests.select(
            "request_id", "query", F.col("received_at").alias("as_of")
        ).distinct()
    )
    listings = materialize(
        encoder.encode_readable(history, "product_text").drop("product_text")
    )
    is_static = F.expr("valid_from IS NULL AND valid_to IS NULL")
    scoring = ScoringConfig(encoder.width)

    queries = materialize(
        encoder.encode_readable(requests.select("query").distinct(), "query")
    )
    static_hits = materialize(nearest(queries, listings.where(is_static), scoring, k))
    max_distances = static_hits.where(F.col("rank") == k).selectExpr(
        "query", "distance AS ceiling"
    )
    queries = queries.join(max_distances, "query", "left")
    versioned = listings.where(~is_static)
    shortlist_size = _LISTED_PER_HIT * k
    versioned_hits = nearest(
        queries,
        versioned,
        scoring,
        shortlist_size,
        carry=["update_id", "valid_from", "valid_to"],
    )

    candidates = _candidate_lists(static_hits, versioned_hits, shortlist_size).join(
        max_distances, "query", "left"
    )
    is_valid = "hit -> (as_of < hit.valid_from OR as_of >= hit.valid_to) IS NOT TRUE"
    results = materialize(
        salted_join(requests, candidates.hint("merge"), "query")
        .withColumn("hits", F.expr(f"slice(filter(hits, {is_valid}), 1, {k})"))
        .withColumn("is_settled", F.isnull("horizon") | (F.size("hits") == k))
        .drop("horizon")
    )
    resolved_hits = (
        results.where("is_settled")
        .select("request_id", F.inline("hits"))
        .drop("valid_from", "valid_to")
    )
    unresolved = materialize(
        results.where("NOT is_settled").select(*requests.columns, "ceiling")
    )
    as_of_hits = nearest(
        encoder.encode(unresolved, "query").drop("query"),
        versioned,
        scoring,
        k,
        carry=["update_id"],
    )
    fallback_hits = as_of_hits.unionByName(
        salted_join(unresolved, static_hits, "query"), allowMissingColumns=True
    )
    hits = resolved_hits.unionByName(fallback_hits.select(*resolved_hits.columns))
    top_hits = top_k_per_group(hits, ["request_id"], ["distance", "product_id"], k)
    return top_hits.select(
        "request_id",
        "rank",
        "product_id",
        "update_id",
        display_distance().alias("score"),
    )


def _candidate_lists(
    static_hits: DataFrame, versioned_hits: DataFrame, shortlist_size: int
) -> DataFrame:
    """Collect each query's sorted ``hits``. If its shortlist is full, truncate at the last versioned hit (``horizon``)."""
    hit = F.struct("distance", "product_id", "update_id", "valid_from", "valid_to")
    cutoff = F.when(F.col("rank") == shortlist_size, F.struct("distance", "product_id"))
    all_hits = versioned_hits.unionByName(static_hits, allowMissingColumns=True)
    candidates = all_hits.groupBy("query").agg(
        F.sort_array(F.collect_list(hit)).alias("hits"), F.max(cutoff).alias("horizon")
    )
    is_within_cutoff = (
        "hit -> horizon IS NULL OR struct(hit.distance, hit.product_id) <= horizon"
    )
    return candidates.withColumn("hits", F.expr(f"filter(hits, {is_within_cutoff})"))
