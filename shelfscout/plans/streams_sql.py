"""Reference SQL for the final results of the streaming jobs."""

from __future__ import annotations

from shelfscout.plans.evaluation_sql import AGREEMENT_METRICS
from shelfscout.plans.indexing_sql import INDEX_UPSERT
from shelfscout.plans.ingest_sql import LOADED
from shelfscout.plans.inputs_sql import (
    PAIRS,
    REQUESTS,
    SCORE,
    DISPLAY_DISTANCE,
    statement,
    tokens,
)
from shelfscout.plans.search_sql import REQUEST_HITS

STREAM_SEARCH_REQUESTS = statement(
    REQUEST_HITS,
    f"SELECT request_id, rank, product_id, {DISPLAY_DISTANCE} AS score FROM hits",
)

STREAM_INDEX_UPSERT = INDEX_UPSERT

STREAM_LABEL_INGEST = statement(
    LOADED,
    f"""SELECT query_id, product_id, count(*) AS judged_rows, avg({SCORE}) AS mean_score
FROM loaded_labels WHERE query_id IS NOT NULL AND product_id IS NOT NULL GROUP BY query_id, product_id""",
)

STREAM_JUDGMENT_METRICS = statement(
    PAIRS,
    "classes AS (SELECT query_id, min(query_class) AS smallest FROM search_queries GROUP BY query_id)",
    f"""SELECT coalesce(smallest, 'unknown') AS query_class, count(*) AS pairs, {AGREEMENT_METRICS}
FROM pairs LEFT JOIN classes USING (query_id) GROUP BY 1""",
)

STREAM_SEARCH_HEALTH = statement(
    REQUESTS,
    f"""typed AS (
    SELECT request_id, coalesce(requested_at, received_at) AS made_at, {tokens("query")} AS words FROM requests)""",
    """known AS (
    SELECT request_id, count(*) AS known_words
    FROM (SELECT request_id, unnest(words) AS token FROM typed) JOIN token_vectors USING (token)
    GROUP BY request_id)""",
    """SELECT made_at::DATE AS request_day, hour(made_at)::INT AS request_hour, count(*) AS requests,
       count(*) - count(known_words) AS blind_requests, sum(len(words))::BIGINT AS tokens,
       sum(len(words) - coalesce(known_words, 0))::BIGINT AS unknown_tokens
FROM typed LEFT JOIN known USING (request_id) GROUP BY 1, 2""",
)
