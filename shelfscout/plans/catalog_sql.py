"""SQL equivalents of the catalogue jobs' results."""

from __future__ import annotations

from shelfscout.plans.inputs_sql import DOCUMENTS, PRODUCT_TEXT, SCORE, split, statement


def _finding_sql(table: str, finding: str, count_expr: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{finding}' AS finding, {count_expr} AS affected_rows,
       count(*) AS total_rows FROM {table} AS own"""


def _not_exists_in(table: str, key: str) -> str:
    return f"NOT EXISTS (FROM {table} AS other WHERE other.{key} = own.{key})"


def _count_unjudged(key: str) -> str:
    return f"count({key}) FILTER ({_not_exists_in('judgments', key)})"


_PRIMARY_KEYS = {
    "products": "product_id",
    "search_queries": "query_id",
    "judgments": "id",
}

CATALOG_INTEGRITY_REPORT = "\nUNION ALL\n".join(
    [
        *(
            _finding_sql(table, "null_id", f"count(*) - count({key})")
            for table, key in _PRIMARY_KEYS.items()
        ),
        *(
            _finding_sql(table, "repeated_id", f"count({key}) - count(DISTINCT {key})")
            for table, key in _PRIMARY_KEYS.items()
        ),
        _finding_sql("products", "no_text", f"count(*) - count({PRODUCT_TEXT})"),
        _finding_sql("products", "unjudged", _count_unjudged("product_id")),
        _finding_sql("search_queries", "no_text", "count(*) - count(query)"),
        _finding_sql("search_queries", "unjudged", _count_unjudged("query_id")),
        _finding_sql(
            "judgments",
            "no_product",
            f"count(*) FILTER ({_not_exists_in('products', 'product_id')})",
        ),
        _finding_sql(
            "judgments",
            "no_query",
            f"count(*) FILTER ({_not_exists_in('search_queries', 'query_id')})",
        ),
    ]
)

SEARCH_FRAME = f"""SELECT query_id, product_id, query, product_name, {PRODUCT_TEXT} AS product_text, {SCORE} AS score
FROM judgments JOIN products USING (product_id) JOIN search_queries USING (query_id)"""

PRODUCT_DOCUMENTS = statement(
    DOCUMENTS,
    "known AS (SELECT product_id, query_id FROM judgments SEMI JOIN search_queries USING (query_id))",
    """SELECT product_id, product_name, product_text, count(query_id) AS judged_rows, count(query_id) > 0 AS judged
FROM product_documents LEFT JOIN known USING (product_id) GROUP BY ALL""",
)

TRAIN_HOLDOUT_SPLIT = f"""SELECT query_id, {split("query_id")} AS split, count(*) AS judged_rows,
       count(DISTINCT product_id) AS products, avg({SCORE}) AS mean_score
FROM judgments WHERE query_id IS NOT NULL GROUP BY query_id"""

INSERT_BATCHES = statement(
    DOCUMENTS,
    """SELECT batch_no, count(*) AS documents, min(product_id) AS first_product_id,
       max(product_id) AS last_product_id, sum(length(product_text))::BIGINT AS characters
FROM (SELECT *, (row_number() OVER (ORDER BY product_id) - 1) // 100 AS batch_no FROM product_documents)
GROUP BY batch_no""",
)
