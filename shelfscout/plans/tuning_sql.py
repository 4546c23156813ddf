"""Reference SQL for the jobs that apply the configured dimension weights."""

from __future__ import annotations

from shelfscout.plans.inputs_sql import (
    SCORE,
    VECTORS,
    correlation,
    cosine,
    nearest,
    split,
    statement,
    unit_vectors,
)

_FACTORS = """factors AS (
    SELECT list(sqrt(greatest(coalesce(weight, 1), 0)) ORDER BY dim_no) AS factor
    FROM range(64) AS dimensions(dim_no) LEFT JOIN dimension_weights USING (dim_no))"""

_SCALED = "list_transform(embedding, lambda x, i: x * factor[i]) AS embedding"

_VARIANTS = ",\n".join(
    [
        VECTORS,
        _FACTORS,
        unit_vectors("base_query", "SELECT query_id, embedding FROM usable_query"),
        unit_vectors(
            "base_product", "SELECT product_id, embedding FROM usable_product"
        ),
        unit_vectors(
            "tuned_query", f"SELECT query_id, {_SCALED} FROM usable_query, factors"
        ),
        unit_vectors(
            "tuned_product",
            f"SELECT product_id, {_SCALED} FROM usable_product, factors",
        ),
    ]
)

APPLY_REWEIGHTING = statement(
    _VARIANTS,
    f"""SELECT product_id, tuned.embedding::FLOAT[] AS tuned_embedding, {cosine("stored", "tuned")} AS cosine_to_base
FROM usable_product AS stored JOIN tuned_product AS tuned USING (product_id)""",
)

TUNED_INDEX_SEARCH = statement(
    _VARIANTS,
    nearest("base_hits", "base_query", "q.query_id", "base_product"),
    nearest("tuned_hits", "tuned_query", "q.query_id", "tuned_product"),
    "hits AS (SELECT 'base' AS variant, * FROM base_hits UNION ALL SELECT 'tuned', * FROM tuned_hits)",
    """SELECT own.*, other.rank AS other_rank
FROM hits AS own LEFT JOIN hits AS other
  ON own.query_id = other.query_id AND own.product_id = other.product_id AND own.variant != other.variant""",
)

COMPARE_VARIANTS = statement(
    _VARIANTS,
    f"""pairs AS (
    SELECT query_id, {SCORE} AS score, {cosine("q", "p")} AS base, {cosine("tq", "tp")} AS tuned
    FROM judgments
    JOIN usable_query AS q USING (query_id) JOIN usable_product AS p USING (product_id)
    JOIN tuned_query AS tq USING (query_id) JOIN tuned_product AS tp USING (product_id))""",
    f"""SELECT {split("query_id")} AS split, count(*) AS pairs, avg(base) AS base_cos_sim, avg(tuned) AS tuned_cos_sim,
       {correlation("base")} AS base_corr_coef, {correlation("tuned")} AS tuned_corr_coef
FROM pairs GROUP BY 1""",
)
