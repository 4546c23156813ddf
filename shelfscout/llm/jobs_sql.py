"""DuckDB reference queries for the corpus job results that can be expressed in SQL. For small tables only."""

_WORDS = r"""
    SELECT doc_id, source, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

NEAR_DUPLICATE_TEXTS = f"""
WITH RECURSIVE worded AS ({_WORDS}),
shingles AS (
    SELECT doc_id, unnest(list_distinct(
        [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)])) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * overlap >= 75 * (a.n_shingles + b.n_shingles - overlap)),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other_id FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id
        AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.93),
reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id),
roots AS (SELECT vec_id, min(other_id) AS component_id FROM reached GROUP BY vec_id)
SELECT vec_id, count(other_id) AS n_links, component_id, vec_id = component_id AS kept
FROM roots LEFT JOIN links USING (vec_id) GROUP BY vec_id, component_id
"""

# Words are never empty, so the empty string serves as the end-of-text token.
WORD_FREQUENCY_SCORES = f"""
WITH worded AS ({_WORDS}),
folds AS (
    SELECT doc_id, xor(4294967295, list_reduce(
        [ord(digit)::BIGINT FOR digit IN string_split(doc_id::VARCHAR, '')],
        lambda crc, code: list_reduce(
            range(8), lambda state, step: xor(state >> 1, (state & 1) * 3988292384), xor(crc, code)),
        4294967295)) % 7 = 2 AS held_out
    FROM documents),
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, '')) AS token FROM worded JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens
"""

# Water-filling: order the sources by cap-to-weight ratio, clamp each prefix, and use the highest resulting level.
SOURCE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len(words) AS size FROM ({_WORDS})),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
