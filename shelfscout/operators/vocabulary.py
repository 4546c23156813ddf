"""Out-of-vocabulary (OOV) token statistics. An encoder's vocabulary is a DataFrame with a ``token`` column."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.encoders.tokenizing import TokenOccurrences
from shelfscout.functions.text import tokens
from shelfscout.operators.catalog import request_counts
from shelfscout.operators.skew import lookup_join


def unknown_tokens(
    documents: DataFrame, requests: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Count the documents, requests and fully OOV requests (``blind_requests``) that contain each OOV token."""
    oov_document_counts = (
        documents.select("product_text")
        .mapInArrow(_count_documents_per_token, "token string, documents bigint")
        .groupBy("token")
        .agg(F.sum("documents").alias("documents"))
        .join(vocabulary.select("token"), "token", "left_anti")
    )
    query_tokens = request_counts(requests).withColumn(
        "token", F.explode(F.array_distinct(tokens("query")))
    )
    is_fully_oov = F.count("known").over(Window.partitionBy("query")) == 0
    oov_request_counts = (
        _flag_known_tokens(query_tokens, vocabulary)
        .withColumn("blind_requests", F.when(is_fully_oov, F.col("requests")))
        .where(F.isnull("known"))
        .select("token", "requests", "blind_requests")
    )
    sums = [
        F.sum(name).alias(name) for name in ("documents", "requests", "blind_requests")
    ]
    return (
        oov_document_counts.unionByName(oov_request_counts, allowMissingColumns=True)
        .groupBy("token")
        .agg(*sums)
        .fillna(0)
    )


def vocabulary_coverage(
    requests: DataFrame, vocabulary: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count requests, requests with no known token, tokens and OOV tokens, grouped by ``group_cols``."""
    query_counts = requests.groupBy(*group_cols, "query").agg(
        F.count("*").alias("requests")
    )
    token_counts = (
        _flag_known_tokens(
            query_counts.withColumn("token", F.explode_outer(tokens("query"))),
            vocabulary,
        )
        .groupBy(*group_cols, "query", "requests")
        .agg(F.count("token").alias("words"), F.count("known").alias("known_words"))
    )
    return token_counts.groupBy(*group_cols).agg(
        F.expr("sum(requests) AS requests"),
        F.expr("sum(if(known_words = 0, requests, 0)) AS blind_requests"),
        F.expr("sum(requests * words) AS tokens"),
        F.expr("sum(requests * (words - known_words)) AS unknown_tokens"),
    )


def _count_documents_per_token(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document frequencies per batch to avoid exploding the catalogue into one row per word."""
    for batch in batches:
        occurrences = TokenOccurrences.in_texts(batch["product_text"])
        doc_freqs = np.bincount(
            occurrences.counts(occurrences.distinct).columns,
            minlength=len(occurrences.distinct),
        )
        yield pa.record_batch(
            {"token": occurrences.distinct, "documents": doc_freqs}
        ).filter(doc_freqs > 0)


def _flag_known_tokens(query_tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return lookup_join(
        query_tokens,
        vocabulary.select("token", F.lit(True).alias("known")),
        "token",
        "left",
    )
