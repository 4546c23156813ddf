"""Ingest raw tab-separated files, staged in the ``feed_lines`` table, into persisted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscout.operators.ingest import RawDataset
from shelfscout.sources.delimited import LABELS, PRODUCTS, QUERIES, FileKind
from shelfscout.sources.tables import load_table, publish_table
from shelfscout.workspace import resolve_output_dir


def catalog_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest products, queries and labels, and return a reconciliation report.

    The report has one row per file, showing whether its header was accepted and how many lines were stored,
    are malformed or have a null ID. Counts are computed by reading back the written tables.
    """
    raw_dataset = RawDataset(load_table(spark, data_dir, "feed_lines"))
    return raw_dataset.account(raw_dataset.store(resolve_output_dir(spark, output_dir)))


def ingest_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the product files, one row per line, and return the table."""
    return _ingest(spark, data_dir, output_dir, PRODUCTS)


def ingest_products_multiline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the product files, allowing quoted fields to span multiple lines."""
    return _ingest(spark, data_dir, output_dir, PRODUCTS, multiline=True)


def ingest_queries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the query files and return the table."""
    return _ingest(spark, data_dir, output_dir, QUERIES)


def ingest_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the label files, adding a numeric score for each label, and return the table."""
    return _ingest(spark, data_dir, output_dir, LABELS)


def ingest_malformed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine lines that fail schema validation, with their location and reason so they can be fixed upstream."""
    malformed_lines = RawDataset(
        load_table(spark, data_dir, "feed_lines")
    ).faulty_lines()
    return publish_table(
        malformed_lines, resolve_output_dir(spark, output_dir), "quarantined_lines"
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    kind: FileKind,
    multiline: bool = False,
) -> DataFrame:
    raw_dataset = RawDataset(load_table(spark, data_dir, "feed_lines"), [kind])
    tables = raw_dataset.store(resolve_output_dir(spark, output_dir), multiline)
    return tables[kind.table].drop("file_id", "line_no", "fault")
