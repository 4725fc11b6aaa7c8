"""Brute-force DuckDB SQL reference implementations of two corpus queries. Suitable for small tables only."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[place:place + 2], ' ') FOR place IN range(1, greatest(2, len(words) - 1))]
    ) AS shingle FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents
JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
LEFT JOIN sizes USING (doc_id)
"""

REPEATED_PASSAGES = r"""
WITH spelled AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
chunks AS MATERIALIZED (
    SELECT doc_id, base, content[base + 1:base + 800] AS chunk
    FROM (SELECT *, unnest(range(0, octet_length(content), 400)) AS base FROM spelled)
),
bytes AS (
    SELECT doc_id, base + step AS place, hex(chunk[step + 1:step + 1]) AS byte,
           if(step + 400 <= octet_length(chunk), md5_number(chunk[step + 1:step + 400]), NULL) AS passage
    FROM (SELECT *, unnest(range(least(400, octet_length(chunk)))) AS step FROM chunks)
),
starts AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM bytes),
covered AS (
    SELECT *, coalesce(max(if(repeated, place, NULL)) OVER (PARTITION BY doc_id ORDER BY place) > place - 400, false)
              AS removed
    FROM starts
),
totals AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed, count(*) FILTER (removed AND NOT follows) AS n_spans,
           string_agg(byte, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM (SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows FROM covered)
    GROUP BY doc_id
),
words AS (
    SELECT doc_id, unnest(found) AS word, unnest(range(len(found))) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM documents)
),
word_windows AS (
    SELECT doc_id, place, if(count(*) OVER ahead = 50, md5_number(string_agg(word, ' ') OVER ahead), NULL) AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
word_starts AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM word_windows),
covered_words AS (
    SELECT doc_id FROM word_starts
    QUALIFY max(if(repeated, place, NULL)) OVER (PARTITION BY doc_id ORDER BY place) > place - 50
),
word_totals AS (SELECT doc_id, count(*) AS n_repeated_words FROM covered_words GROUP BY doc_id)
SELECT doc_id, octet_length(content) AS n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
       sha256(unhex(coalesce(kept, ''))) AS kept_sha256, coalesce(n_repeated_words, 0) AS n_repeated_words
FROM spelled LEFT JOIN totals USING (doc_id) LEFT JOIN word_totals USING (doc_id)
"""
