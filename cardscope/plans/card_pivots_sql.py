"""DuckDB reference query for the per-card category levels."""

from cardscope.plans.purchases_sql import DAY_COLUMN, select_subsets, union

_DIMENSIONS = (
    "category_1",
    "category_2",
    "category_3",
    "month_lag",
    "subsector_id",
    "weekend",
)

CATEGORY_LEVELS = f"""
WITH dated AS (
    SELECT *, CAST(isodow(purchase_date) >= 6 AS INTEGER) AS weekend,
        count(DISTINCT {DAY_COLUMN}) OVER (PARTITION BY subset, card_id) AS all_days
    FROM {select_subsets("historical", "authorized", "recent", "new")}
)
SELECT subset, card_id, dimension, level, count(*) AS purchases,
    CASE WHEN dimension <> 'weekend' THEN count(DISTINCT {DAY_COLUMN}) / max(all_days) END AS day_share
FROM ({union("SELECT *, '{0}' AS dimension, {0} AS level FROM dated", _DIMENSIONS)})
WHERE level IS NOT NULL GROUP BY subset, card_id, dimension, level
"""
