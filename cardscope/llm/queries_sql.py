"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

BEST_MATCHING_DOCUMENTS = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), lowered AS (
    SELECT is_item, id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM texts
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM lowered
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS all_terms FROM postings
), impacts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * length * documents // all_terms))) AS impact
    FROM postings, corpus
), scores AS (
    SELECT id AS item_id, doc_id, sum(impact)::BIGINT AS score
    FROM terms JOIN impacts USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
