"""SQL equivalents of the build pipelines' results."""

from __future__ import annotations

from shelfscout.plans.evaluation_sql import AGREEMENT_METRICS
from shelfscout.plans.ingest_sql import LOADED
from shelfscout.plans.inputs_sql import (
    DOCUMENTS,
    documents,
    encoded,
    nearest,
    statement,
    text_pairs,
)


def _version_summary_sql(version: int, stage: str, vector_col: str) -> str:
    return statement(
        DOCUMENTS,
        encoded("indexed", "product_documents", "product_text", vector_col),
        encoded("asked", "(SELECT 'navy velvet couch' AS query)", "query", vector_col),
        nearest("best", "asked", "q.query", "indexed", 1),
        f"""SELECT {version} AS version, '{stage}' AS stage, max(len(embedding))::INT AS width, count(*) AS documents,
       count(*) FILTER (norm = 0) AS zero_vectors, (SELECT product_id FROM best) AS top_product_id
FROM indexed""",
    )


BASE_SEARCH_BUILD = statement(
    LOADED,
    documents("loaded_products"),
    text_pairs(
        "pairs", "base_vector", "loaded_products", "loaded_queries", "loaded_labels"
    ),
    f"""SELECT 'base' AS variant, (SELECT count(*) FROM product_documents) AS documents, count(*) AS pairs, {AGREEMENT_METRICS}
FROM pairs""",
)

INDEX_MODEL_SWAP = f"""({_version_summary_sql(1, "Archived", "base_vector")})
UNION ALL
({_version_summary_sql(2, "Production", "alt_vector")})"""
