"""Brute-force DuckDB SQL reference implementations of the corpus queries. Ids must be unique."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
    UNION ALL SELECT NULL, item_id, text, true FROM benchmark
), split AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, is_item, size, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda n: {'place': n, 'phrase': array_to_string(words[n:n + size - 1], ' ')}
    ), recursive := true)
    FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.place, d.place + d.size)) AS word
    FROM windows d JOIN windows i ON d.phrase = i.phrase
    WHERE i.is_item AND NOT d.is_item
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id)
WHERE NOT is_item
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS phrase
    FROM words
), counted AS (
    SELECT doc_id, word, place,
        place + 34 <= n_words AND count(*) OVER (PARTITION BY phrase) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""

RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
    UNION ALL SELECT NULL, item_id, text, true FROM benchmark
), counted AS (
    SELECT doc_id, item_id, is_item, term, count(*) AS tf
    FROM (
        SELECT *, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
        sum(tf) OVER (PARTITION BY doc_id) AS n,
        count(DISTINCT doc_id) OVER () AS all_docs, sum(tf) OVER () AS all_terms
    FROM counted WHERE NOT is_item
), scores AS (
    SELECT i.item_id, p.doc_id, sum(
        floor(1000 * ln((2 * all_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * p.tf // (1000 * p.tf + 8 * (10 + 90 * n * all_docs // all_terms)))
    )::BIGINT AS score
    FROM counted i JOIN postings p ON i.is_item AND i.term = p.term
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
