"""Brute-force DuckDB SQL reference implementations of selected corpus queries."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""

JACCARD_CLASSES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
listed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
shingled AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM listed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR lead(word, 2) OVER text IS NOT NULL
),
sets AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingled USING (doc_id) GROUP BY doc_id),
members AS (SELECT * FROM sets JOIN shingled USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT r.doc_id, l.partner FROM reachable r JOIN links l ON l.doc_id = r.reached
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(reached) FROM reachable r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sets s
"""

# Covers the license query columns that depend only on exact phrase matches.
LICENSE_PHRASES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
listed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
labelled AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text AS pair,
           CASE WHEN pair = 'cc by' THEN 'cc-by'
                WHEN pair = 'general public' AND lead(word, 2) OVER text = 'license' THEN 'gpl'
                WHEN pair = 'all rights' AND lead(word, 2) OVER text = 'reserved' THEN 'reserved' END AS label
    FROM listed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN labelled USING (doc_id)
GROUP BY ALL
"""

# Covers the language model query columns that depend only on unigram counts. DuckDB has no CRC-32 function,
# so the checksum is computed bit by bit with the standard polynomial.
UNIGRAM_SCORES = f"""
WITH RECURSIVE checksums AS (
    SELECT doc_id, 0 AS n_bits, 4294967295::BIGINT AS crc FROM documents
    UNION ALL
    SELECT doc_id, n_bits + 1,
           xor(crc >> 1, 3988292384 * (xor(crc, ascii((doc_id::VARCHAR)[n_bits // 8 + 1]) >> (n_bits % 8)) & 1))
    FROM checksums WHERE n_bits < 8 * length(doc_id::VARCHAR)
),
tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out, unnest(list_append({_WHITESPACE_TOKENS}, ' ')) AS token
    FROM documents JOIN checksums USING (doc_id) WHERE n_bits = 8 * length(doc_id::VARCHAR)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
