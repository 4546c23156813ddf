"""Reference SQL for the expected results of the indexing jobs."""

from __future__ import annotations

from shelfscout.plans.inputs_sql import (
    DOCUMENTS,
    INDEXED,
    PRODUCT_TEXT,
    QUERY_TEXTS,
    DISPLAY_DISTANCE,
    UPDATED_DOCUMENTS,
    encoded,
    is_finite,
    nearest,
    norm,
    statement,
)

_DOCUMENT_COLUMNS = (
    "product_id, product_name, product_text, embedding::FLOAT[] AS embedding"
)

INDEX_CREATE = statement(
    INDEXED, f"SELECT 'base' AS variant, {_DOCUMENT_COLUMNS} FROM indexed"
)

INDEX_APPEND = statement(
    DOCUMENTS,
    f"""appended AS (
    SELECT *, NULL::BIGINT AS update_id FROM product_documents
    UNION ALL
    SELECT product_id, product_name, {PRODUCT_TEXT}, update_id
    FROM product_updates ANTI JOIN product_documents USING (product_id)
    WHERE product_id IS NOT NULL AND NOT withdrawn AND {PRODUCT_TEXT} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at, update_id) = 1)""",
    encoded("indexed", "appended", "product_text"),
    f"SELECT {_DOCUMENT_COLUMNS}, update_id FROM indexed",
)

INDEX_UPSERT = statement(
    DOCUMENTS,
    UPDATED_DOCUMENTS,
    encoded("indexed", "updated_documents", "product_text"),
    f"SELECT {_DOCUMENT_COLUMNS}, update_id FROM indexed",
)

# Before the final compaction, the files contain the snapshot from the start of the final week plus its daily changes.
INDEX_COMPACTION = statement(
    DOCUMENTS,
    UPDATED_DOCUMENTS,
    QUERY_TEXTS,
    encoded("indexed", "updated_documents", "product_text"),
    encoded("asked", "query_texts", "query"),
    nearest("hits", "asked", "q.query_id, q.query", "indexed"),
    f"""daily AS (
    SELECT product_id, withdrawn, received_at::DATE AS day, (changed_at, update_id) AS age,
           received_at >= (SELECT date_trunc('week', max(received_at)) FROM product_updates) AS is_recent
    FROM (SELECT DISTINCT * FROM product_updates)
    WHERE product_id IS NOT NULL AND (withdrawn OR {PRODUCT_TEXT} IS NOT NULL)
    QUALIFY age = max(age) OVER (PARTITION BY product_id ORDER BY day)),
folded AS (SELECT product_id, arg_max(withdrawn, day) AS withdrawn FROM daily WHERE NOT is_recent GROUP BY ALL),
phases AS (
    SELECT 'before' AS phase,
           (SELECT count(*) FROM product_documents ANTI JOIN folded USING (product_id))
           + (SELECT count(*) FROM folded WHERE NOT withdrawn)
           + (SELECT count(*) FROM daily WHERE is_recent AND NOT withdrawn) AS stored_vectors
    UNION ALL
    SELECT 'after', count(*) FROM indexed)""",
    f"""SELECT phase, query_id, query, rank, product_id, {DISPLAY_DISTANCE} AS score, update_id,
       (SELECT count(*) FROM indexed) AS documents, stored_vectors
FROM hits JOIN indexed USING (product_id), phases""",
)

VECTOR_VALIDATION = f"""SELECT product_id,
       CASE WHEN delivered.product_id IS NULL THEN 'missing'
            WHEN listed.product_id IS NULL THEN 'stale'
            WHEN embedding IS NULL THEN 'null'
            WHEN len(embedding) != 64 THEN 'wrong_width'
            WHEN NOT {is_finite("embedding")} THEN 'not_finite'
            WHEN {norm("embedding")} = 0 THEN 'zero'
            ELSE 'ok' END AS status,
       len(embedding)::INT AS width
FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL) AS listed
FULL JOIN product_vectors AS delivered USING (product_id)"""
