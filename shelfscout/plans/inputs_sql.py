"""Shared common table expressions (CTEs) for the jobs' reference SQL.

The reference queries use DuckDB SQL to compute each job's expected result from the source tables by brute force.
"""

from __future__ import annotations

SCORE = "CASE lower(label) WHEN 'exact' THEN 1.0 WHEN 'partial' THEN 0.75 ELSE 0.0 END::DOUBLE"
PRODUCT_TEXT = "coalesce(product_description, product_name)"
DISTANCE = "pow(list_distance(q.embedding, p.embedding), 2)"
DISPLAY_DISTANCE = "if(distance < 1e-9, 0.0, distance)"


def statement(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final SELECT."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def tokens(text: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), '[a-z0-9]+')"


def md5_to_bigint(value: str) -> str:
    return f"('0x' || substr(md5({value}::VARCHAR), 1, 8))::BIGINT"


def split(query_id: str) -> str:
    return f"if({md5_to_bigint(query_id)} % 10 < 8, 'train', 'holdout')"


def is_finite(vector: str) -> str:
    return f"len(list_filter({vector}, lambda x: x IS NULL OR NOT isfinite(x))) = 0"


def norm(vector: str) -> str:
    return f"sqrt(coalesce(list_sum(list_transform({vector}, lambda x: x::DOUBLE * x)), 0))"


def cosine(left: str, right: str) -> str:
    return f"coalesce(list_dot_product({left}.embedding, {right}.embedding) / nullif({left}.norm * {right}.norm, 0), 0)"


def correlation(x: str, y: str = "score") -> str:
    return f"CASE WHEN max({x}) - min({x}) > 1e-12 AND min({y}) < max({y}) THEN corr({x}, {y}) END"


def unit_vectors(name: str, select_sql: str) -> str:
    """Build a CTE that L2-normalizes ``embedding`` in ``select_sql`` and sets ``norm`` to 1, or 0 for zero vectors."""
    return f"""{name} AS MATERIALIZED (
    SELECT * EXCLUDE (embedding, size), sign(size) AS norm,
           list_transform(embedding, lambda x: x / if(size = 0, 1, size)) AS embedding
    FROM (SELECT *, {norm("embedding")} AS size FROM ({select_sql})))"""


def encoded(
    name: str, source: str, text_col: str, vector_col: str = "base_vector"
) -> str:
    """Build a CTE that adds the embedding of ``text_col`` to each row of ``source``."""
    return unit_vectors(
        name,
        f"""SELECT rows.*, coalesce(sums.embedding, zero.embedding) AS embedding
    FROM {source} AS rows
    LEFT JOIN (
        WITH distinct_texts AS MATERIALIZED (
            SELECT row_number() OVER () AS text_no, text FROM (SELECT DISTINCT {text_col} AS text FROM {source})),
        token_counts AS MATERIALIZED (
            SELECT text_no, token, count(*)::DOUBLE AS occurrences
            FROM (SELECT text_no, unnest({tokens("text")}) AS token FROM distinct_texts) GROUP BY ALL),
        elements AS MATERIALIZED (
            SELECT token, unnest({vector_col})::DOUBLE AS element, unnest(range(len({vector_col}))) AS dim FROM token_vectors),
        totals AS (
            SELECT text_no, dim, sum(occurrences * element) AS total
            FROM token_counts JOIN elements USING (token) GROUP BY ALL)
        SELECT text, embedding
        FROM (SELECT text_no, list(total ORDER BY dim) AS embedding FROM totals GROUP BY ALL)
        JOIN distinct_texts USING (text_no)) AS sums ON sums.text = rows.{text_col},
    (SELECT list_transform(any_value({vector_col}), lambda x: 0::DOUBLE) AS embedding FROM token_vectors) AS zero""",
    )


def nearest(
    name: str, queries: str, keys: str, products: str, k: int = 5, where: str = "true"
) -> str:
    """Build a CTE of the ``k`` nearest non-zero products per non-zero query. Qualify ``keys`` with ``q.``."""
    return f"""{name} AS (
    SELECT {keys}, row_number() OVER (PARTITION BY {keys} ORDER BY {DISTANCE}, p.product_id)::INT AS rank,
           p.product_id, {DISTANCE} AS distance
    FROM {queries} AS q, {products} AS p
    WHERE q.norm > 0 AND p.norm > 0 AND {where}
    QUALIFY rank <= {k})"""


def usable_vectors(entity: str) -> str:
    return f"""usable_{entity} AS MATERIALIZED (
    SELECT {entity}_id, embedding::DOUBLE[] AS embedding, {norm("embedding")} AS norm
    FROM {entity}_vectors WHERE len(embedding) = 64 AND {is_finite("embedding")})"""


def documents(products: str = "products") -> str:
    return f"""product_documents AS (
    SELECT product_id, product_name, {PRODUCT_TEXT} AS product_text
    FROM {products} WHERE product_id IS NOT NULL AND {PRODUCT_TEXT} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS FIRST, product_text) = 1)"""


def text_pairs(
    name: str, vector_col: str, products: str, queries: str, judgments: str
) -> str:
    """Build CTEs giving each judged text pair's score, cosine similarity and whether either vector is zero."""
    products_sql = f"(SELECT product_id, {PRODUCT_TEXT} AS product_text FROM {products} WHERE {PRODUCT_TEXT} IS NOT NULL)"
    queries_sql = f"(SELECT query_id, query FROM {queries} WHERE query IS NOT NULL)"
    return f"""{encoded(f"{name}_products", products_sql, "product_text", vector_col)},
{encoded(f"{name}_queries", queries_sql, "query", vector_col)},
{name} AS (
    SELECT {SCORE} AS score, {cosine("q", "p")} AS cosine, q.norm * p.norm = 0 AS is_zero
    FROM {judgments} JOIN {name}_products AS p USING (product_id) JOIN {name}_queries AS q USING (query_id))"""


DOCUMENTS = documents()
INDEXED = f"{DOCUMENTS},\n{encoded('indexed', 'product_documents', 'product_text')}"
VECTORS = f"{usable_vectors('query')},\n{usable_vectors('product')}"

QUERY_TEXTS = """query_texts AS (
    SELECT DISTINCT query_id, query FROM search_queries WHERE query_id IS NOT NULL AND query IS NOT NULL)"""

REQUESTS = "requests AS (SELECT DISTINCT * FROM search_requests)"

PAIRS = f"""{VECTORS},
pairs AS (
    SELECT query_id, product_id, {SCORE} AS score, {cosine("q", "p")} AS cosine
    FROM judgments JOIN usable_query AS q USING (query_id) JOIN usable_product AS p USING (product_id))"""

UPDATED_DOCUMENTS = f"""deciding AS (
    SELECT product_id, product_name, {PRODUCT_TEXT} AS product_text, update_id, withdrawn
    FROM product_updates WHERE product_id IS NOT NULL AND (withdrawn OR {PRODUCT_TEXT} IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1),
updated_documents AS (
    SELECT *, NULL::BIGINT AS update_id FROM product_documents ANTI JOIN deciding USING (product_id)
    UNION ALL
    SELECT * EXCLUDE (withdrawn) FROM deciding WHERE NOT withdrawn)"""
