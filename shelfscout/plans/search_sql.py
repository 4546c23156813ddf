"""Reference SQL for the exact search jobs."""

from __future__ import annotations

from shelfscout.plans.encoding_sql import hashed_vectors
from shelfscout.plans.inputs_sql import (
    DISTANCE,
    DOCUMENTS,
    INDEXED,
    PRODUCT_TEXT,
    QUERY_TEXTS,
    REQUESTS,
    DISPLAY_DISTANCE,
    UPDATED_DOCUMENTS,
    VECTORS,
    cosine,
    encoded,
    nearest,
    statement,
)

ENCODED_QUERIES = f"{QUERY_TEXTS},\n{encoded('asked', 'query_texts', 'query')}"
TEXT_KEYS = "q.query_id, q.query"
_RESULT_COLUMNS = f"rank, product_id, product_name, product_text AS product_description, {DISPLAY_DISTANCE} AS score"

REQUEST_HITS = ",\n".join(
    [
        INDEXED,
        REQUESTS,
        encoded("asked", "(SELECT DISTINCT query FROM requests)", "query"),
        nearest("text_hits", "asked", "q.query", "indexed"),
        "hits AS (SELECT * FROM requests JOIN text_hits USING (query))",
    ]
)


def lexical_hits(k: int) -> str:
    return f"""{hashed_vectors("document_sums", "product_documents", "product_id", "product_text")},
{hashed_vectors("query_sums", "query_texts", "query_id, query", "query")},
lexical AS (
    SELECT query_id, query,
           row_number() OVER (PARTITION BY query_id, query ORDER BY round(cosine, 9) DESC, product_id)::INT AS rank,
           product_id, cosine
    FROM (SELECT query_id, query, product_id, sum(q.unit_weight * d.unit_weight) AS cosine
          FROM query_sums AS q JOIN document_sums AS d USING (bucket) GROUP BY ALL)
    WHERE round(cosine, 9) > 0 QUALIFY rank <= {k})"""


def _vector_search(
    *extra_ctes: str, products: str = "usable_product", where: str = "true"
) -> str:
    hits_cte = nearest("hits", "usable_query", "q.query_id", products, where=where)
    return statement(VECTORS, *extra_ctes, hits_cte, "SELECT * FROM hits")


BATCH_SEARCH = statement(
    REQUEST_HITS,
    f"SELECT request_id, {_RESULT_COLUMNS} FROM hits JOIN indexed USING (product_id)",
)

SINGLE_QUERY_SEARCH = statement(
    INDEXED,
    encoded("asked", "(SELECT 'Navy velvet couch' AS query)", "query"),
    nearest("hits", "asked", "q.query", "indexed"),
    f"SELECT {_RESULT_COLUMNS} FROM hits JOIN indexed USING (product_id)",
)

PRODUCT_EXPOSURE = statement(
    REQUEST_HITS,
    """SELECT product_id, count(request_id) AS shown, count(*) FILTER (rank = 1) AS shown_first,
       count(DISTINCT query) AS query_texts
FROM product_documents LEFT JOIN hits USING (product_id) GROUP BY product_id""",
)

KNN_SQUARED_DISTANCE = _vector_search()

KNN_COSINE_AND_DOT = statement(
    VECTORS,
    f"""scored AS (
    SELECT metric, query_id, product_id,
           if(metric = 'dot', list_dot_product(q.embedding, p.embedding), {cosine("q", "p")}) AS similarity
    FROM usable_query AS q, usable_product AS p, (VALUES ('cosine'), ('dot')) AS metrics(metric)
    WHERE q.norm > 0 AND p.norm > 0)""",
    """SELECT metric, query_id,
       row_number() OVER (PARTITION BY metric, query_id ORDER BY similarity DESC, product_id)::INT AS rank,
       product_id, similarity
FROM scored QUALIFY rank <= 5""",
)

SEARCH_HASHED_TEXT = statement(
    DOCUMENTS, QUERY_TEXTS, lexical_hits(5), "SELECT * FROM lexical"
)

SEARCH_HYBRID = statement(
    INDEXED,
    ENCODED_QUERIES,
    lexical_hits(20),
    nearest("semantic", "asked", TEXT_KEYS, "indexed", 20),
    """merged AS (
    SELECT query_id, query, product_id, lexical.rank AS lexical_rank, semantic.rank AS semantic_rank,
           coalesce(1 / (60 + lexical.rank), 0) + coalesce(1 / (60 + semantic.rank), 0) AS fused
    FROM lexical FULL JOIN semantic USING (query_id, query, product_id))""",
    """SELECT query_id, query,
       row_number() OVER (PARTITION BY query_id, query ORDER BY round(fused, 9) DESC, product_id)::INT AS rank,
       product_id, fused, lexical_rank, semantic_rank
FROM merged QUALIFY rank <= 5""",
)

SEARCH_WITHIN_CLASS = _vector_search(
    """allowed AS (
    SELECT query_id, product_id FROM search_queries JOIN products ON lower(query_class) = lower(product_class))""",
    where="EXISTS (FROM allowed WHERE allowed.query_id = q.query_id AND allowed.product_id = p.product_id)",
)

SEARCH_FILTERED = _vector_search(
    r"""qualifying AS (
    FROM usable_product WHERE product_id IN (
        SELECT product_id FROM products
        WHERE average_rating >= 4 AND rating_count >= 10 AND NOT isnan(average_rating) AND NOT isnan(rating_count)
          AND regexp_matches(lower(product_features), '(^|\|) *material *: *oak *(\||$)')))""",
    products="qualifying",
)

SEARCH_RADIUS = statement(
    VECTORS,
    """SELECT query_id, product_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, product_id) AS rank,
       distance
FROM (SELECT query_id, product_id, pow(list_distance(q.embedding, p.embedding), 2) AS distance
      FROM usable_query AS q, usable_product AS p WHERE q.norm > 0 AND p.norm > 0)
WHERE distance <= 0.8""",
)

SEARCH_COLLAPSE_COPIES = statement(
    VECTORS,
    """alike AS (
    SELECT embedding, norm, min(product_id) AS product_id, count(*) AS copies FROM usable_product GROUP BY ALL)""",
    nearest("hits", "usable_query", "q.query_id", "alike"),
    "SELECT hits.*, copies FROM hits JOIN alike USING (product_id)",
)

SEARCH_RESULTS_REFRESH = statement(
    INDEXED,
    UPDATED_DOCUMENTS,
    encoded("reindexed", "updated_documents", "product_text"),
    ENCODED_QUERIES,
    nearest("old_hits", "asked", TEXT_KEYS, "indexed"),
    nearest("new_hits", "asked", TEXT_KEYS, "reindexed"),
    """SELECT query_id, query, product_id, old_hits.rank AS old_rank, new_hits.rank AS new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'moved' END AS movement
FROM old_hits FULL JOIN new_hits USING (query_id, query, product_id)
WHERE old_rank IS DISTINCT FROM new_rank""",
)

SEARCH_HISTORY_REPLAY = statement(
    DOCUMENTS,
    REQUESTS,
    f"""listings AS (
    SELECT product_id, product_text, NULL::BIGINT AS update_id, '-infinity'::TIMESTAMP AS changed_at,
           '-infinity'::TIMESTAMP AS received_at
    FROM product_documents
    UNION
    SELECT product_id, if(withdrawn, NULL, {PRODUCT_TEXT}), update_id, changed_at, received_at
    FROM product_updates WHERE product_id IS NOT NULL AND (withdrawn OR {PRODUCT_TEXT} IS NOT NULL))""",
    encoded("versions", "listings", "product_text"),
    encoded("asked", "requests", "query"),
    f"""known AS (
    SELECT request_id, product_id, update_id, {DISTANCE} AS distance, p.norm
    FROM asked AS q, versions AS p WHERE q.norm > 0 AND p.received_at <= q.received_at
    QUALIFY row_number() OVER (PARTITION BY request_id, product_id ORDER BY changed_at DESC, update_id DESC) = 1)""",
    f"""SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, product_id)::INT AS rank,
       product_id, update_id, {DISPLAY_DISTANCE} AS score
FROM known WHERE norm > 0 QUALIFY rank <= 5""",
)
