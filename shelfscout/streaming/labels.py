"""Streaming jobs that process relevance judgments from raters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.bounded import broadcast_if_few_rows
from shelfscout.operators.evaluation import COSINE_MOMENTS, agreement_metrics
from shelfscout.operators.ingest import RawDataset
from shelfscout.operators.pairs import scored_judgments, vector_pairs, with_cosines
from shelfscout.sources.delimited import LABELS
from shelfscout.sources.delivery import with_file_metadata, number_lines
from shelfscout.sources.tables import publish_table
from shelfscout.streaming.base import StreamJob
from shelfscout.streaming.tables import StreamTable

VECTORS_PER_BUCKET = 50_000


class LabelIngestJob(StreamJob):
    """Ingests tab-separated label files from a text stream and aggregates relevance scores per query and product.

    Each file gets the same header validation and declared schema as in batch ingestion. Rejected files are
    recorded in the ``refused`` table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        schema = (
            "query_id bigint, product_id bigint, judged_rows bigint, score_sum double"
        )
        self._grades = StreamTable(spark, f"{folder}/grades", schema, _sum_by_pair)
        self.refused = StreamTable(
            spark, f"{folder}/refused", "file_path string, data_lines bigint"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_file_metadata(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        raw_dataset = RawDataset(number_lines(batch_df, LABELS), [LABELS])
        if not raw_dataset.refused.isEmpty():
            self.refused.add(raw_dataset.refused, batch_id)
        labels_df = raw_dataset.records(LABELS)
        scores_df = scored_judgments(labels_df).selectExpr(
            "query_id", "product_id", "1L AS judged_rows", "score AS score_sum"
        )
        self._grades.add(_sum_by_pair(scores_df), batch_id)

    def result(self) -> DataFrame:
        return (
            self._grades.read()
            .withColumn("mean_score", F.col("score_sum") / F.col("judged_rows"))
            .drop("score_sum")
        )


class JudgmentMetricsJob(StreamJob):
    """Incrementally updates mean cosine similarity and its correlation with relevance scores per query class.

    Product vectors are written once, hash-partitioned by ID, so each micro-batch reads only the buckets it needs.
    """

    def __init__(
        self,
        folder: str,
        queries: DataFrame,
        query_vectors: DataFrame,
        product_vectors: DataFrame,
        width: int,
    ):
        super().__init__(folder)
        self._classes = queries.groupBy("query_id").agg(
            F.min("query_class").alias("query_class")
        )
        self._query_vectors = query_vectors
        self._bucket = F.pmod(
            F.hash("product_id"),
            F.lit(product_vectors.count() // VECTORS_PER_BUCKET + 1),
        )
        bucketed_df = product_vectors.withColumn("bucket", self._bucket).hint(
            "rebalance", "bucket"
        )
        self._product_vectors = publish_table(
            bucketed_df, folder, "product_vectors", partition_by=["bucket"]
        )
        self._width = width
        schema = f"query_class string, {COSINE_MOMENTS.schema}"
        self._moments = StreamTable(
            queries.sparkSession, f"{folder}/moments", schema, _merge_by_class
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        row_count, buckets = batch_df.agg(
            F.count("*"), F.collect_set(self._bucket)
        ).first()
        judged_ids_df = broadcast_if_few_rows(
            batch_df.select("product_id").distinct(), row_count
        )
        products_df = self._product_vectors.where(F.col("bucket").isin(buckets)).join(
            judged_ids_df, "product_id", "left_semi"
        )
        pairs_df = vector_pairs(batch_df, self._query_vectors, products_df, self._width)
        per_query_df = (
            with_cosines(pairs_df, self._width)
            .groupBy("query_id")
            .agg(*COSINE_MOMENTS.of_rows())
        )
        enriched_df = per_query_df.join(self._classes, "query_id", "left").fillna(
            "unknown", ["query_class"]
        )
        self._moments.add(_merge_by_class(enriched_df), batch_id)

    def result(self) -> DataFrame:
        return (
            self._moments.read()
            .select("query_class", *agreement_metrics())
            .drop("loss")
        )


def _sum_by_pair(votes: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("judged_rows", "score_sum")]
    return votes.groupBy("query_id", "product_id").agg(*sum_exprs)


def _merge_by_class(moments: DataFrame) -> DataFrame:
    return moments.groupBy("query_class").agg(*COSINE_MOMENTS.merged())
