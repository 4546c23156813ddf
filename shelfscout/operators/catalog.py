"""Build search documents and graded relevance data from the catalogue tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.grades import label_score
from shelfscout.functions.text import product_text
from shelfscout.operators.skew import Salting, lookup_join
from shelfscout.operators.unique import deduplicate_by_key

logger = logging.getLogger(__name__)

_NO_PRODUCT_TEXT = "product_name IS NULL AND product_description IS NULL"


def listings(products: DataFrame) -> DataFrame:
    """Return (product_id, product_name, product_text) for rows with a non-null id and text."""
    df = products.select("product_id", "product_name", product_text())
    return df.where("product_id IS NOT NULL AND product_text IS NOT NULL")


def documents(products: DataFrame) -> DataFrame:
    """Deduplicate listings by product_id, keeping the first by name, then text, so the result is deterministic."""
    return deduplicate_by_key(listings(products), "product_id", counted=products)


def apply_updates(product_documents: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert or delete documents according to each product's latest valid update."""
    changes = get_latest_updates(updates)
    upserts = changes.where("NOT withdrawn").select(*product_documents.columns)
    return product_documents.join(
        changes.select("product_id"), "product_id", "left_anti"
    ).unionByName(upserts)


def log_dropped_rows(products: DataFrame) -> None:
    """Log how many rows ``documents`` drops for a missing id or text."""
    drop_conditions = (
        "product_id IS NULL",
        f"product_id IS NOT NULL AND {_NO_PRODUCT_TEXT}",
    )
    counts = products.selectExpr(
        *(f"count_if({condition})" for condition in drop_conditions)
    ).first()
    level = logging.WARNING if any(counts) else logging.INFO
    logger.log(
        level, "Left out %d product rows without an id and %d without a text", *counts
    )


def query_texts(queries: DataFrame) -> DataFrame:
    """Return the distinct (query_id, query) rows where both columns are non-null."""
    return queries.select("query_id", "query").dropna().distinct()


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Return (request_id, query) for requests with a non-null query, dropping duplicate deliveries."""
    return requests.select("request_id", "query").where("query IS NOT NULL").distinct()


def request_counts(requests: DataFrame) -> DataFrame:
    """Count the distinct ``requests`` for each ``query`` text."""
    return (
        distinct_requests(requests).groupBy("query").agg(F.count("*").alias("requests"))
    )


def graded_rows(
    products: DataFrame, queries: DataFrame, judgments: DataFrame
) -> DataFrame:
    """Score each judgment and join it to all matching product and query rows."""
    scored = judgments.select("query_id", "product_id", label_score().alias("score"))
    texts = products.select("product_id", "product_name", product_text())
    with_products = Salting.measure("product_id", judgments, products).join(
        scored, texts
    )
    joined = lookup_join(with_products, queries.select("query_id", "query"), "query_id")
    return joined.select(
        "query_id", "product_id", "query", "product_name", "product_text", "score"
    )


def with_judgment_counts(
    product_documents: DataFrame, queries: DataFrame, judgments: DataFrame
) -> DataFrame:
    """Add a ``judged_rows`` count and a ``judged`` flag to each document, ignoring judgments of unknown queries."""
    matched_judgments = lookup_join(
        judgments, queries.select("query_id").distinct(), "query_id"
    )
    counts = matched_judgments.groupBy("product_id").agg(
        F.count("*").alias("judged_rows")
    )
    with_counts = product_documents.join(counts, "product_id", "left").fillna(
        0, ["judged_rows"]
    )
    return with_counts.withColumn("judged", F.col("judged_rows") > 0)


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep updates that have a ``product_id`` and either withdraw the product or provide a ``product_text``."""
    return _updates_with_text(updates).where("withdrawn OR product_text IS NOT NULL")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each product, by the merchant's event time (``changed_at``)."""
    latest = F.max(
        F.struct("changed_at", "update_id", "withdrawn", "product_name", "product_text")
    )
    return (
        filter_valid_updates(updates)
        .groupBy("product_id")
        .agg(latest.alias("change"))
        .select("product_id", "change.*")
    )


def get_first_listings(updates: DataFrame) -> DataFrame:
    """Return the earliest received update for each product that has a text and is not a withdrawal."""
    upserts = _updates_with_text(updates).where(
        "NOT withdrawn AND product_text IS NOT NULL"
    )
    first = F.min(
        F.struct(
            "received_at", "update_id", "changed_at", "product_name", "product_text"
        )
    )
    return (
        upserts.groupBy("product_id")
        .agg(first.alias("change"))
        .select("product_id", "change.*")
        .drop("received_at")
    )


def check_integrity(
    products: DataFrame, queries: DataFrame, judgments: DataFrame
) -> DataFrame:
    """Count null keys, duplicate keys and orphaned rows in the three tables.

    Each table is aggregated to one row per key first, so hot keys cannot skew the joins.
    """
    product_stats = _key_stats(products, judgments, "product_id", _NO_PRODUCT_TEXT)
    query_stats = _key_stats(queries, judgments, "query_id", "query IS NULL")
    judgment_stats = (
        judgments.groupBy("id")
        .agg(F.count("*").alias("own_rows"))
        .agg(*_id_stats("id"))
    )
    return reduce(
        DataFrame.unionByName,
        [
            _unpivot_findings(product_stats, "products", orphans="no_product"),
            _unpivot_findings(query_stats, "search_queries", orphans="no_query"),
            _unpivot_findings(judgment_stats, "judgments"),
        ],
    )


def _updates_with_text(updates: DataFrame) -> DataFrame:
    return updates.where("product_id IS NOT NULL").select("*", product_text())


def _id_stats(key: str) -> list[Column]:
    return [
        F.expr("sum(own_rows) AS total"),
        F.expr(f"sum(own_rows) FILTER (WHERE {key} IS NULL) AS null_id"),
        F.expr(f"sum(own_rows - 1) FILTER (WHERE {key} IS NOT NULL) AS repeated_id"),
    ]


def _key_stats(
    df: DataFrame, judgments: DataFrame, key: str, no_text_expr: str
) -> DataFrame:
    counts = df.groupBy(key).agg(
        F.count("*").alias("own_rows"),
        F.expr(f"count_if({no_text_expr}) AS textless_rows"),
    )
    judgment_counts = judgments.groupBy(key).agg(F.count("*").alias("judged_rows"))
    return counts.join(judgment_counts, key, "full").agg(
        *_id_stats(key),
        F.expr("sum(textless_rows) AS no_text"),
        F.expr(
            f"sum(own_rows) FILTER (WHERE {key} IS NOT NULL AND judged_rows IS NULL) AS unjudged"
        ),
        F.expr("sum(judged_rows) FILTER (WHERE own_rows IS NULL) AS orphans"),
        F.expr("sum(judged_rows) AS all_judgments"),
    )


def _unpivot_findings(
    stats: DataFrame, table_name: str, orphans: str | None = None
) -> DataFrame:
    """Unpivot a single row of statistics into one row per finding. Orphans are reported under the judgments table."""

    def build_finding(
        table: str, name: str, affected_column: str, total_column: str
    ) -> Column:
        counts = F.col(affected_column).alias("affected_rows"), F.col(
            total_column
        ).alias("total_rows")
        return F.struct(
            F.lit(table).alias("table_name"), F.lit(name).alias("finding"), *counts
        )

    finding_names = [
        name
        for name in ("null_id", "repeated_id", "no_text", "unjudged")
        if name in stats.columns
    ]
    findings = [
        build_finding(table_name, name, name, "total") for name in finding_names
    ]
    if orphans:
        findings.append(build_finding("judgments", orphans, "orphans", "all_judgments"))
    return stats.fillna(0).select(F.inline(F.array(*findings)))
