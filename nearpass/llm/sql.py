"""Reference SQL for the corpus queries that can be expressed in plain SQL (DuckDB dialect, not optimised for scale)."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row, vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT q.row, q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY row ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, {_WORDS} AS words FROM documents),
words AS (SELECT row, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT row,
           string_agg(word, ' ') OVER (PARTITION BY row ORDER BY place ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING) AS run
    FROM words QUALIFY place <= greatest(length - 3, 1)),
sizes AS MATERIALIZED (SELECT row, doc_id, count(run) AS size FROM texts LEFT JOIN shingles USING (row) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.row AS one, b.row AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (run) GROUP BY ALL)
    JOIN sizes a ON a.row = one JOIN sizes b ON b.row = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)),
reached(row, id) AS (SELECT row, doc_id FROM sizes UNION SELECT other, id FROM reached JOIN links ON one = row)
SELECT doc_id, size AS n_shingles, min(id) AS component_id, doc_id IS NOT DISTINCT FROM min(id) AS kept
FROM sizes JOIN reached USING (row) GROUP BY row, doc_id, size"""

# DuckDB has no CRC-32, so this reads ``split_documents``: the documents with a precomputed ``held_out`` flag.
UNIGRAM_SCORES_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, held_out, list_append({_WORDS}, '') AS tokens FROM split_documents),
tokens AS (SELECT row, doc_id, held_out, unnest(tokens) AS token FROM texts),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       sum(log10((coalesce(uses, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY row, doc_id, held_out, train_tokens"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           payload_bytes >= 100 AND first_id IS DISTINCT FROM page_id AS is_revisit
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM payloads"""
