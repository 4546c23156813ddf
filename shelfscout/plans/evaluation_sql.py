"""Reference SQL for the expected results of the evaluation jobs."""

from __future__ import annotations

from shelfscout.plans.inputs_sql import (
    INDEXED,
    PAIRS,
    SCORE,
    VECTORS,
    correlation,
    cosine,
    encoded,
    nearest,
    statement,
    text_pairs,
)
from shelfscout.plans.search_sql import ENCODED_QUERIES, TEXT_KEYS, lexical_hits

AGREEMENT_METRICS = f"avg(cosine) AS cos_sim, {correlation('cosine')} AS corr_coef"

_GRADES = f"""grades AS (
    SELECT query_id, product_id, avg({SCORE}) AS grade, grade >= 0.5 AS is_relevant
    FROM judgments WHERE query_id IS NOT NULL AND product_id IS NOT NULL GROUP BY query_id, product_id)"""

_GRADED_COSINES = f"""{VECTORS},
{_GRADES},
graded AS (
    SELECT grades.*, {cosine("q", "p")} AS cosine
    FROM grades JOIN usable_query AS q USING (query_id) JOIN usable_product AS p USING (product_id)
    WHERE q.norm > 0 AND p.norm > 0)"""

_IDEAL_RANKING_STATS = """ideal AS (
    SELECT query_id, count(*) FILTER (is_relevant) AS relevant,
           sum(grade / log2(place + 1)) FILTER (place <= 5) AS ideal_gain
    FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS place FROM grades)
    GROUP BY query_id)"""

# The logged metrics, excluding run_id because it changes on every run.
VECTOR_METRICS = statement(
    PAIRS,
    f"figures AS (SELECT count(*) AS pairs, {AGREEMENT_METRICS} FROM pairs)",
    """SELECT unnest(['cos_sim', 'corr_coef']) AS metric, unnest([cos_sim, corr_coef]) AS metric_value,
       pairs, 'base' AS variant FROM figures""",
)

METRICS_BY_QUERY = statement(
    PAIRS,
    f"""SELECT query_id, count(*) AS pairs, avg(cosine) AS cos_sim, avg(score) AS mean_score,
       avg(pow(cosine - score, 2)) AS loss, {correlation("cosine")} AS corr_coef
FROM pairs GROUP BY query_id""",
)

METRICS_BY_CATEGORY = statement(
    PAIRS,
    """categories AS (
    SELECT product_id,
           list_filter(list_transform(string_split(min(category_hierarchy), '/'), lambda l: trim(l, ' ')),
                       lambda l: l != '') AS levels
    FROM products GROUP BY product_id)""",
    """nodes AS (
    SELECT *, unnest(range(coalesce(len(levels), 0) + 1))::INT AS depth
    FROM pairs LEFT JOIN categories USING (product_id))""",
    f"""SELECT coalesce(array_to_string(levels[:depth], ' / '), '') AS path, depth, count(*) AS pairs,
       count(DISTINCT product_id) AS products, {AGREEMENT_METRICS}
FROM nodes GROUP BY 1, 2""",
)

RANK_CORRELATION = statement(
    PAIRS,
    """ranked AS (
    SELECT score,
           rank() OVER (ORDER BY level) + (count(*) OVER (PARTITION BY level) - 1) / 2 AS cosine_rank,
           rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS score_rank,
           count(*) FILTER (score = 0) OVER (ORDER BY level)
               - count(*) FILTER (score = 0) OVER (PARTITION BY level) / 2 AS others_below
    FROM (SELECT score, round(cosine, 9) AS level FROM pairs))""",
    f"""SELECT count(*) AS pairs, count(*) FILTER (score > 0) AS relevant_pairs,
       {correlation("cosine_rank", "score_rank")} AS spearman,
       avg(others_below) FILTER (score > 0) / nullif(count(*) FILTER (score = 0), 0) AS auc
FROM ranked""",
)

CUTOFF_CURVE = statement(
    PAIRS,
    """SELECT cutoff_percent::INT AS cutoff_percent, count(cosine) AS kept,
       count(*) FILTER (score > 0) AS kept_relevant, kept_relevant / nullif(kept, 0) AS kept_precision,
       kept_relevant / nullif((SELECT count(*) FROM pairs WHERE score > 0), 0) AS kept_recall
FROM range(5, 100, 5) AS cutoffs(cutoff_percent) LEFT JOIN pairs ON cosine >= cutoff_percent / 100
GROUP BY cutoff_percent""",
)

RANKING_QUALITY = statement(
    VECTORS,
    _GRADES,
    nearest("hits", "usable_query", "q.query_id", "usable_product"),
    _IDEAL_RANKING_STATS,
    "graded_hits AS (SELECT * FROM hits JOIN grades USING (query_id, product_id))",
    """SELECT query_id, count(grade)::INT AS judged_hits, count(*) FILTER (is_relevant) / 5 AS precision_at_5,
       count(*) FILTER (is_relevant) / nullif(relevant, 0) AS recall_at_5,
       coalesce(1 / min(rank) FILTER (is_relevant), 0) AS reciprocal_rank,
       coalesce(sum(grade / log2(rank + 1)), 0) / nullif(ideal_gain, 0) AS ndcg_at_5
FROM usable_query LEFT JOIN graded_hits USING (query_id) LEFT JOIN ideal USING (query_id)
WHERE norm > 0 GROUP BY query_id, relevant, ideal_gain""",
)

TEXT_SEARCH_QUALITY = statement(
    INDEXED,
    ENCODED_QUERIES,
    encoded("alt_indexed", "product_documents", "product_text", "alt_vector"),
    encoded("alt_asked", "query_texts", "query", "alt_vector"),
    lexical_hits(5),
    nearest("base_hits", "asked", TEXT_KEYS, "indexed"),
    nearest("alt_hits", "alt_asked", TEXT_KEYS, "alt_indexed"),
    _GRADES,
    _IDEAL_RANKING_STATS,
    """graded_hits AS (
    FROM (SELECT 'hashing' AS method, * FROM lexical
          UNION ALL SELECT 'base', * FROM base_hits
          UNION ALL SELECT 'alt', * FROM alt_hits)
    JOIN grades USING (query_id, product_id))""",
    """lists AS (
    SELECT method, count(grade) AS judged_hits, count(*) FILTER (is_relevant) / 5 AS precision_at_5,
           coalesce(1 / min(rank) FILTER (is_relevant), 0) AS reciprocal_rank,
           coalesce(sum(grade / log2(rank + 1)), 0) / nullif(ideal_gain, 0) AS ndcg_at_5
    FROM (SELECT *, unnest(['hashing', 'base', 'alt']) AS method FROM query_texts)
    LEFT JOIN graded_hits USING (method, query_id, query) LEFT JOIN ideal USING (query_id)
    GROUP BY method, query_id, query, ideal_gain)""",
    """SELECT method, count(*) AS queries, sum(judged_hits)::BIGINT AS judged_hits,
       avg(precision_at_5) AS precision_at_5, avg(reciprocal_rank) AS reciprocal_rank, avg(ndcg_at_5) AS ndcg_at_5
FROM lists GROUP BY method""",
)

UNJUDGED_TOP_HITS = statement(
    INDEXED,
    ENCODED_QUERIES,
    nearest("hits", "asked", TEXT_KEYS, "indexed"),
    """SELECT query_id, query, rank, product_id, product_name, product_text
FROM hits JOIN product_documents USING (product_id) ANTI JOIN judgments USING (query_id, product_id)""",
)

JUDGED_AVERAGE_PRECISION = statement(
    _GRADED_COSINES,
    """placed AS (
    SELECT *, row_number() OVER by_cosine AS place, count(*) FILTER (is_relevant) OVER by_cosine AS found,
           count(*) FILTER (is_relevant) OVER (PARTITION BY query_id) AS relevant
    FROM graded WINDOW by_cosine AS (PARTITION BY query_id ORDER BY round(cosine, 9) DESC, product_id))""",
    """SELECT query_id, count(*) AS products, relevant, avg(found / place) FILTER (is_relevant) AS average_precision,
       count(*) FILTER (is_relevant AND place <= relevant) / nullif(relevant, 0) AS r_precision
FROM placed GROUP BY query_id, relevant""",
)

WORST_PAIRS = statement(
    _GRADED_COSINES,
    "texts AS (SELECT query_id, min(query) AS query FROM search_queries GROUP BY query_id)",
    "names AS (SELECT product_id, min(product_name) AS product_name FROM products GROUP BY product_id)",
    """SELECT row_number() OVER (ORDER BY round(abs(cosine - grade), 9) DESC, query_id, product_id)::INT AS rank,
       query_id, product_id, query, product_name, cosine, grade, abs(cosine - grade) AS gap
FROM graded LEFT JOIN texts USING (query_id) LEFT JOIN names USING (product_id) QUALIFY rank <= 100""",
)

ENCODER_COMPARISON = statement(
    text_pairs("base_pairs", "base_vector", "products", "search_queries", "judgments"),
    text_pairs("alt_pairs", "alt_vector", "products", "search_queries", "judgments"),
    "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS encoder, count(*) AS pairs, count(*) FILTER (is_zero) AS zero_pairs, {AGREEMENT_METRICS}
FROM {name}_pairs"""
        for name in ("base", "alt")
    ),
)

JUDGMENT_CONFLICTS = statement(
    f"""votes AS (
    SELECT query_id, product_id, {SCORE} AS score, count(*) AS n
    FROM judgments WHERE query_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)""",
    """SELECT query_id, product_id, sum(n)::BIGINT AS judged_rows, sum(if(score = 1, n, 0))::BIGINT AS exact_rows,
       sum(if(score = 0.75, n, 0))::BIGINT AS partial_rows, sum(if(score = 0, n, 0))::BIGINT AS zero_rows,
       sum(n * score) / sum(n) AS mean_score, first(score ORDER BY n DESC, score) AS majority_score
FROM votes GROUP BY query_id, product_id HAVING count(*) > 1""",
)
