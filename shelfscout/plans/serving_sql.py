"""Reference SQL for the serving jobs."""

from __future__ import annotations

from shelfscout.plans.inputs_sql import (
    DOCUMENTS,
    QUERY_TEXTS,
    DISPLAY_DISTANCE,
    UPDATED_DOCUMENTS,
    encoded,
    nearest,
    statement,
)

_INITIAL_DOCUMENTS = "(SELECT *, NULL::BIGINT AS update_id FROM product_documents)"


def _version_documents_sql(
    version: int, stage: str, documents: str, vector_column: str
) -> str:
    return statement(
        DOCUMENTS,
        UPDATED_DOCUMENTS,
        encoded("indexed", documents, "product_text", vector_column),
        f"""SELECT {version} AS version, '{stage}' AS stage, product_id, product_name, product_text,
       embedding::FLOAT[] AS embedding, update_id
FROM indexed""",
    )


def _version_hits_sql(
    phases: list[str], version: int, documents: str, vector_column: str
) -> str:
    return statement(
        DOCUMENTS,
        UPDATED_DOCUMENTS,
        QUERY_TEXTS,
        encoded("indexed", documents, "product_text", vector_column),
        encoded("asked", "query_texts", "query", vector_column),
        nearest("hits", "asked", "q.query_id, q.query", "indexed"),
        f"""SELECT unnest({phases}) AS phase, query_id, query, rank, {version} AS version, product_id, product_name,
       {DISPLAY_DISTANCE} AS score
FROM hits JOIN indexed USING (product_id)""",
    )


PRODUCTION_MODEL_UPDATE = f"""({_version_documents_sql(1, "Archived", _INITIAL_DOCUMENTS, "base_vector")})
UNION ALL
({_version_documents_sql(2, "Archived", _INITIAL_DOCUMENTS, "alt_vector")})
UNION ALL
({_version_documents_sql(3, "Production", "updated_documents", "alt_vector")})"""

MODEL_ROLLBACK = f"""({_version_hits_sql(["original", "restored"], 1, "product_documents", "base_vector")})
UNION ALL
({_version_hits_sql(["replaced"], 2, "updated_documents", "alt_vector")})"""
