"""DuckDB reference queries for the data quality checks."""

from cardscope.plans.purchases_sql import (
    CARDS,
    DEDUPLICATED_MERCHANTS,
    PURCHASES,
    render_each,
    union,
)
from cardscope.sources.schemas import PURCHASE_TABLES, SOURCE_TABLES

_UNIQUENESS_CHECK_TEMPLATE = "SELECT '{0}_unique' AS check_name, count(*) AS checked, count(*) - count(DISTINCT {2}) AS failed FROM {1}"
_LOG_CHECKS_TEMPLATE = f"""
    SELECT '{{0}}_card_known', count(*), count(*) FILTER (card_id NOT IN (SELECT card_id FROM {CARDS})) FROM {{1}}
    UNION ALL
    SELECT '{{0}}_merchant_known', count(*), count(*) FILTER (merchant_id NOT IN (SELECT merchant_id FROM merchants))
    FROM {{1}} WHERE merchant_id IS NOT NULL
    UNION ALL
    SELECT '{{0}}_no_repeats', count(*),
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (txn_id) FROM {{1}}))
    FROM {{1}}"""
_UNIQUE_KEYS = [
    ("train", "train_cards", "card_id"),
    ("test", "test_cards", "card_id"),
    ("merchant", "merchants", "merchant_id"),
]

INPUT_CHECKS = f"""
SELECT *, failed = 0 AS passed FROM (
    {union(_UNIQUENESS_CHECK_TEMPLATE, _UNIQUE_KEYS)}
    UNION ALL SELECT 'splits_disjoint', count(*), count(*) FILTER (a.card_id = b.card_id)
    FROM train_cards a FULL JOIN test_cards b ON a.card_id = b.card_id
    UNION ALL SELECT 'template_matches', count(*), count(*) FILTER (a.card_id IS DISTINCT FROM b.card_id)
    FROM score_template a FULL JOIN test_cards b ON a.card_id = b.card_id
    UNION ALL {union(_LOG_CHECKS_TEMPLATE, PURCHASE_TABLES.items())}
)
"""

SCHEMA_CONFORMANCE = f"""
WITH stored AS (
    {union("SELECT '{0}' AS table_name, column_name, true AS present FROM (DESCRIBE {0})", SOURCE_TABLES)}
), listed AS (
    SELECT table_name, column_name, count(*) AS listings,
        if(count(DISTINCT column_role) = 1, max(column_role), NULL) AS column_role
    FROM data_dictionary GROUP BY table_name, column_name
), common AS (
    SELECT column_name FROM stored WHERE table_name = 'merchants'
    INTERSECT SELECT column_name FROM stored WHERE table_name = 'new_transactions'
)
SELECT table_name, column_name,
    CASE WHEN present AND listings > 0 THEN 'ok' WHEN present THEN 'undocumented' ELSE 'absent' END AS status,
    coalesce(listings, 0) AS entries, column_role,
    table_name IN ('merchants', 'new_transactions') AND column_name IN (SELECT * FROM common) AS shared
FROM stored FULL JOIN listed USING (table_name, column_name)
"""

_MERCHANT_ATTRIBUTES = (
    "merchant_category_id",
    "subsector_id",
    "category_1",
    "city_id",
    "state_id",
    "category_2",
)

MERCHANT_CONFLICTS = f"""
SELECT source, p.merchant_id, count(*) AS purchases, count(DISTINCT ({render_each("p.{}", _MERCHANT_ATTRIBUTES)})) AS descriptions,
    (SELECT count(*) FROM merchants m WHERE m.merchant_id = p.merchant_id) AS listings,
    CASE WHEN count(f.merchant_id) > 0
        THEN count(*) FILTER ({render_each("p.{0} IS DISTINCT FROM f.{0}", _MERCHANT_ATTRIBUTES, " OR ")}) END AS disagreeing
FROM {PURCHASES} p LEFT JOIN {DEDUPLICATED_MERCHANTS} f ON f.merchant_id = p.merchant_id
WHERE p.merchant_id IS NOT NULL GROUP BY source, p.merchant_id
"""

FIRST_CARD_HISTORY = f"""
SELECT source, txn_id, card_id, authorized_flag, merchant_id, purchase_date, purchase_amount,
    most_recent_sales_range, most_recent_purchases_range
FROM {PURCHASES} LEFT JOIN {DEDUPLICATED_MERCHANTS} USING (merchant_id)
WHERE card_id = (SELECT card_id FROM historical_transactions ORDER BY txn_id LIMIT 1)
"""

FIRST_MERCHANT_LISTINGS = """
SELECT * FROM merchants WHERE merchant_id = (
    SELECT merchant_id FROM historical_transactions WHERE merchant_id IS NOT NULL ORDER BY txn_id LIMIT 1
)
"""
