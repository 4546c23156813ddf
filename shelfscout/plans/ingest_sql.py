"""Reference SQL for the expected results of the ingest jobs."""

from __future__ import annotations

from shelfscout.plans.inputs_sql import SCORE, statement

_FILES = r"""files AS (
    SELECT file_id, file_name, line_text = replace(CASE file_name
        WHEN 'product.csv' THEN 'product_id,product_name,product_class,category hierarchy,'
            || 'product_description,product_features,rating_count,average_rating,review_count'
        WHEN 'query.csv' THEN 'query_id,query,query_class'
        ELSE 'id,query_id,product_id,label' END, ',', chr(9)) AS accepted
    FROM feed_lines WHERE line_no = 1)"""

_ONE_RECORD_PER_LINE = r"""records AS (
    SELECT * FROM feed_lines JOIN files USING (file_id, file_name) WHERE regexp_matches(line_text, '\S'))"""

_MULTILINE_FIELD_PATTERN = r'(?:"(?:[^"]|"")*)?[^\t\n]*'
_MULTILINE_RECORDS = rf"""records AS (
    SELECT * FROM (
        SELECT file_id, file_name, accepted, 2 AS line_no,
               unnest(regexp_extract_all(string_agg(chr(10) || line_text, '' ORDER BY line_no),
                                         '\n({_MULTILINE_FIELD_PATTERN}(?:\t{_MULTILINE_FIELD_PATTERN})*)', 1)) AS line_text
        FROM feed_lines JOIN files USING (file_id, file_name)
        WHERE feed_lines.line_no > 1 GROUP BY file_id, file_name, accepted)
    WHERE line_text != '')"""

_PARSED = r"""split_records AS (
    SELECT *, list_transform(
        regexp_extract_all(chr(9) || line_text, '\t((?:"(?:[^"]|"")*)?[^\t]*)', 1),
        lambda f: nullif(if(f[1] = '"',
                            replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                                || regexp_replace(f, '^"(?:[^"]|"")*"?', ''),
                            f), '')) AS texts
    FROM records),
parsed AS (
    SELECT *,
           list_transform(texts, lambda f: if(regexp_full_match(f, '[+-]?\d+'), try_cast(f AS BIGINT), NULL)) AS ids,
           list_transform(texts, lambda f: if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
                                              try_cast(f AS FLOAT), NULL)) AS numbers,
           CASE file_name WHEN 'product.csv' THEN 9 WHEN 'query.csv' THEN 3 ELSE 4 END AS expected,
           CASE WHEN NOT accepted THEN 'bad_header'
                WHEN line_no = 1 THEN NULL
                WHEN len(texts) < expected THEN 'too_few_fields'
                WHEN len(texts) > expected THEN 'too_many_fields'
                WHEN list_count(ids[:1]) < list_count(texts[:1])
                  OR file_name = 'label.csv' AND list_count(ids[:3]) < list_count(texts[:3])
                  OR list_count(numbers[7:]) < list_count(texts[7:]) THEN 'bad_number' END AS reason
    FROM split_records),
loaded AS (SELECT * FROM parsed WHERE accepted AND line_no > 1),
loaded_products AS (
    SELECT ids[1] AS product_id, texts[2] AS product_name, texts[3] AS product_class,
           texts[4] AS category_hierarchy, texts[5] AS product_description, texts[6] AS product_features,
           numbers[7] AS rating_count, numbers[8] AS average_rating, numbers[9] AS review_count
    FROM loaded WHERE file_name = 'product.csv'),
loaded_queries AS (
    SELECT ids[1] AS query_id, texts[2] AS query, texts[3] AS query_class
    FROM loaded WHERE file_name = 'query.csv'),
loaded_labels AS (
    SELECT ids[1] AS id, ids[2] AS query_id, ids[3] AS product_id, texts[4] AS label
    FROM loaded WHERE file_name = 'label.csv')"""

LOADED = ",\n".join([_FILES, _ONE_RECORD_PER_LINE, _PARSED])

INGEST_PRODUCTS = statement(LOADED, "SELECT * FROM loaded_products")
INGEST_PRODUCTS_MULTILINE = statement(
    _FILES, _MULTILINE_RECORDS, _PARSED, "SELECT * FROM loaded_products"
)
INGEST_QUERIES = statement(LOADED, "SELECT * FROM loaded_queries")
INGEST_LABELS = statement(
    LOADED, f"SELECT *, {SCORE} AS label_score FROM loaded_labels"
)

INGEST_MALFORMED_LINES = statement(
    LOADED,
    "SELECT file_id, line_no, file_name, reason, line_text FROM parsed WHERE reason IS NOT NULL",
)

CATALOG_INGEST = statement(
    LOADED,
    "data AS (SELECT *, if(file_name = 'label.csv', texts[4], NULL) AS label FROM parsed WHERE line_no > 1)",
    f"""SELECT file_id, files.file_name, files.accepted, count(line_no) AS data_lines,
       count(*) FILTER (data.accepted) AS stored_rows,
       count(reason) FILTER (data.accepted) AS malformed_rows,
       count(*) FILTER (data.accepted AND ids[1] IS NULL) AS null_id_rows,
       coalesce(sum({SCORE}) FILTER (data.accepted), 0) AS score_sum
FROM files LEFT JOIN data USING (file_id) GROUP BY ALL""",
)
