"""SQL equivalents of the encoding jobs' results."""

from __future__ import annotations

from shelfscout.plans.inputs_sql import (
    DOCUMENTS,
    PRODUCT_TEXT,
    REQUESTS,
    SCORE,
    encoded,
    is_finite,
    md5_to_bigint,
    norm,
    statement,
    tokens,
)


def hashed_vectors(cte_name: str, source: str, key_cols: str, text_col: str) -> str:
    """Build a CTE of each text's non-zero hash bucket sums, both raw and L2-normalized."""
    return f"""{cte_name} AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY {key_cols})) AS unit_weight
    FROM (SELECT {key_cols}, ({md5_to_bigint("token")} % 1024)::INT AS bucket,
                 sum(if(md5(token)[9] < '8', 1, -1))::BIGINT AS weight
          FROM (SELECT {key_cols}, unnest({tokens(text_col)}) AS token FROM {source})
          GROUP BY ALL HAVING weight != 0))"""


ENCODE_TEXTS = statement(
    f"""texts AS (
    FROM (SELECT {PRODUCT_TEXT} AS text FROM products UNION SELECT query FROM search_queries)
    WHERE text IS NOT NULL)""",
    encoded("vectors", "texts", "text", "alt_vector"),
    f"""known AS (
    SELECT text, count(alt_vector) AS known_tokens
    FROM (SELECT text, unnest({tokens("text")}) AS token FROM texts) JOIN token_vectors USING (token)
    GROUP BY text)""",
    f"""SELECT text, len({tokens("text")}) AS tokens, coalesce(known_tokens, 0) AS known_tokens,
       embedding::FLOAT[] AS embedding
FROM vectors LEFT JOIN known USING (text)""",
)

ENCODE_HASHED = statement(
    DOCUMENTS,
    hashed_vectors("sums", "product_documents", "product_id", "product_text"),
    """SELECT product_id, coalesce(bucket, 0) AS bucket, coalesce(weight, 0) AS weight,
       coalesce(unit_weight, 0) AS unit_weight
FROM product_documents LEFT JOIN sums USING (product_id)""",
)

NORMALIZE_VECTORS = f"""SELECT product_id, CASE WHEN {is_finite("embedding")} THEN {norm("embedding")} END AS norm,
       CASE WHEN norm IS NOT NULL THEN list_transform(embedding, lambda x: x / if(size = 0, 1, size)) END AS unit_vector
FROM (SELECT *, {norm("embedding")} AS size FROM product_vectors)"""

PAIR_SIMILARITIES = statement(
    f"""matched AS (
    SELECT id, query_id, product_id, {SCORE} AS score, {norm("q.embedding")} * {norm("p.embedding")} AS norms,
           CASE WHEN len(q.embedding) = len(p.embedding) AND {is_finite("q.embedding")} AND {is_finite("p.embedding")}
                THEN list_zip(q.embedding::DOUBLE[], p.embedding::DOUBLE[]) END AS elements
    FROM judgments JOIN query_vectors AS q USING (query_id) JOIN product_vectors AS p USING (product_id))""",
    """SELECT id, query_id, product_id, score, dot / if(norms = 0, 1, norms) AS cosine, dot, distance
FROM (SELECT *, list_sum(list_transform(elements, lambda e: e[1] * e[2])) AS dot,
             list_sum(list_transform(elements, lambda e: pow(e[1] - e[2], 2))) AS distance FROM matched)""",
)

VOCABULARY_GAPS = statement(
    DOCUMENTS,
    REQUESTS,
    f"asked AS (SELECT request_id, unnest({tokens('query')}) AS token FROM requests)",
    f"""uses AS (
    SELECT product_id, unnest({tokens("product_text")}) AS token FROM product_documents
    UNION ALL BY NAME
    SELECT *, request_id NOT IN (SELECT request_id FROM asked JOIN token_vectors USING (token)) AS blind FROM asked)""",
    """SELECT token, count(DISTINCT product_id) AS documents, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (blind) AS blind_requests
FROM uses ANTI JOIN token_vectors USING (token) GROUP BY token""",
)
