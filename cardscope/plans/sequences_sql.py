"""DuckDB SQL queries for ID sequences and their vectors. Each document is built in full, then tokenised."""

from cardscope.plans.combinatorial_sql import ID_COLUMNS, SEGMENT_EXPR
from cardscope.plans.purchases_sql import CARDS, PURCHASES, union

_WORDS_TEMPLATE = "SELECT *, '{0}' AS id_column, coalesce(CAST({0} AS VARCHAR), 'nan') AS word FROM segmented"

ID_SEQUENCES = f"""
WITH segmented AS (SELECT *, {SEGMENT_EXPR} FROM {PURCHASES}),
wanted AS (
    SELECT *, unnest(['hist', 'new', 'all']) AS segment
    FROM (SELECT card_id, unnest({list(ID_COLUMNS)}) AS id_column FROM {CARDS})
)
SELECT card_id, id_column, segment,
    coalesce(string_agg(word, ' ' ORDER BY source DESC, txn_id), '-1') AS id_sequence, count(word) AS purchases
FROM wanted LEFT JOIN ({union(_WORDS_TEMPLATE, ID_COLUMNS)}) USING (card_id, id_column, segment)
GROUP BY card_id, id_column, segment
"""

_TOKENS = rf"(SELECT *, regexp_extract_all(lower(id_sequence), '[\pL\pN_]{{2,}}') AS tokens FROM ({ID_SEQUENCES}))"

TERM_COUNTS = f"""
SELECT card_id, id_column, segment, term, count(*) AS term_count
FROM (SELECT card_id, id_column, segment, unnest(tokens) AS term FROM {_TOKENS}) GROUP BY ALL
"""

TFIDF_WEIGHTS = f"""
WITH neighbours AS (
    SELECT card_id, id_column, segment, unnest(tokens) AS token, unnest(tokens[2:]) AS follower FROM {_TOKENS}
), counts AS (
    SELECT card_id, id_column, segment, term, count(*) AS tf
    FROM (SELECT *, unnest([token, token || ' ' || follower]) AS term FROM neighbours)
    WHERE term IS NOT NULL GROUP BY ALL
), raw AS (
    SELECT *, (1 + ln(tf)) * (1 + ln((1 + n) / (1 + df))) AS weight
    FROM (
        SELECT *, count(*) OVER (PARTITION BY id_column, segment, term) AS df, (SELECT count(*) FROM {CARDS}) AS n
        FROM counts
    ) WHERE df >= 3 AND 10 * df <= 9 * n
)
SELECT card_id, id_column, segment, term,
    weight / sqrt(sum(weight * weight) OVER (PARTITION BY card_id, id_column, segment)) AS weight
FROM raw
"""

VECTOR_ENTRIES = f"""
SELECT card_id, split,
    dense_rank() OVER (ORDER BY
        list_position({list(ID_COLUMNS)}, id_column), list_position(['new', 'hist', 'all'], segment), kind, term
    ) - 1 AS slot,
    id_column, segment, kind, term, value
FROM (
    SELECT 'count' AS kind, * EXCLUDE (term_count), CAST(term_count AS DOUBLE) AS value FROM ({TERM_COUNTS})
    UNION ALL SELECT 'tfidf', * FROM ({TFIDF_WEIGHTS})
) JOIN {CARDS} USING (card_id)
"""
