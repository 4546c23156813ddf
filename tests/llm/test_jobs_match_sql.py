"""Test jobs against reference SQL where their results can be fully or partly expressed in SQL."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from shelfscout.llm import jobs, jobs_sql
from shelfscout.sources.tables import table_path
from tests.helpers import assert_same_result


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicate_texts, jobs_sql.NEAR_DUPLICATE_TEXTS),
        (jobs.near_duplicate_embeddings, jobs_sql.NEAR_DUPLICATE_EMBEDDINGS),
        (jobs.language_model_scores, jobs_sql.WORD_FREQUENCY_SCORES),
        (jobs.source_mix, jobs_sql.SOURCE_TARGETS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_reference_sql(spark, small_tables, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(table_path(small_tables, name)).create_view(name)
        expected = pa.table(connection.sql(sql))
    assert_same_result(job(spark, small_tables).select(expected.column_names), expected)
