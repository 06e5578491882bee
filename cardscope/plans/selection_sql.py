"""DuckDB SQL queries for the deterministic feature selection methods."""

from cardscope.plans.combinatorial_sql import CROSS_CELLS, FEATURE_NAMES, NONZERO_CELLS
from cardscope.plans.feature_table_sql import cells
from cardscope.plans.purchases_sql import RESTORED_AMOUNT, union
from cardscope.sources.schemas import PURCHASE_TABLES

NULL_RATES = f"""
SELECT feature, n - having_it AS null_count, null_count / n AS null_rate, 100 * null_count < 99 * n AS kept
FROM (
    SELECT feature, count(target) AS having_it, (SELECT count(*) FROM train_cards) AS n
    FROM ({CROSS_CELLS}) LEFT JOIN train_cards USING (card_id) GROUP BY feature
)
"""

CORRELATION_RANKING = f"""
WITH dense AS (
    SELECT feature, target, coalesce(value, 0) AS value
    FROM (SELECT card_id, target, unnest((SELECT list(feature) FROM ({FEATURE_NAMES}))) AS feature FROM train_cards)
    LEFT JOIN ({NONZERO_CELLS}) USING (card_id, feature)
), scores AS (
    SELECT feature, if(min(value) < max(value) AND min(target) < max(target), abs(corr(value, target)), NULL) AS score
    FROM dense GROUP BY feature
)
SELECT feature, CAST(row_number() OVER (ORDER BY round(score, 8) DESC NULLS LAST, feature) AS INTEGER) AS feature_rank,
    score
FROM scores QUALIFY feature_rank <= 300
"""

_ACTIVITY = union(
    f"""
    SELECT card_id, '{{0}}' AS source, count(txn_id) AS purchases, count(*) FILTER (authorized_flag = 'N') AS declined,
        coalesce(sum({RESTORED_AMOUNT}), 0) AS amount, count(DISTINCT merchant_id) AS merchants,
        count(DISTINCT city_id) AS cities, count(DISTINCT CAST(purchase_date AS DATE)) AS days
    FROM train_cards LEFT JOIN {{1}} USING (card_id) GROUP BY card_id""",
    PURCHASE_TABLES.items(),
)

INFORMATION_SCORES = f"""
WITH ranked AS (
    SELECT feature, count(*) OVER (PARTITION BY feature) AS n,
        rank() OVER (PARTITION BY feature ORDER BY value) - 1 AS smaller_values,
        rank() OVER (PARTITION BY feature ORDER BY target) - 1 AS smaller_targets
    FROM (
        {cells("SELECT card_id, coalesce(COLUMNS('feature_.'), 0) FROM train_cards")}
        UNION ALL {cells(_ACTIVITY, "source || '_' || name", "card_id, source")}
    ) JOIN train_cards USING (card_id)
), joint AS (
    SELECT feature, a, b, a * smaller_values // n AS x, b * smaller_targets // n AS y, count(*) / max(n) AS p
    FROM (SELECT *, unnest([2, 4, 8, 16]) AS b FROM (SELECT *, unnest([2, 4, 8, 16]) AS a FROM ranked))
    WHERE a * b <= greatest(4, pow(n, 0.6)) GROUP BY feature, a, b, x, y
), terms AS (
    SELECT *,
        p * ln(p / sum(p) OVER (PARTITION BY feature, a, b, x) / sum(p) OVER (PARTITION BY feature, a, b, y)) AS nats
    FROM joint
)
SELECT feature, max(score) AS score
FROM (SELECT feature, sum(nats) / ln(least(a, b)) AS score FROM terms GROUP BY feature, a, b) GROUP BY feature
"""
