"""DuckDB SQL for the main feature tables, in long format, and for the training tasks."""

from cardscope.plans import card_behaviour_sql as behaviour
from cardscope.plans import card_lifecycle_sql as lifecycle
from cardscope.plans import card_profiles_sql as profiles
from cardscope.plans.card_pivots_sql import CATEGORY_LEVELS
from cardscope.plans.purchases_sql import CARDS, select_subsets
from cardscope.plans.second_order_sql import SPREAD_OF_TOTALS, SPREAD_OF_VARIETY


def cells(query: str, name_expr: str = "name", keys: str = "card_id") -> str:
    """Return SQL that unpivots a query to non-null ``(card_id, feature, value)`` rows; ``name_expr`` is SQL for the feature name."""
    return f"""
    SELECT card_id, {name_expr} AS feature, value
    FROM (SELECT {keys}, CAST(COLUMNS(* EXCLUDE ({keys})) AS DOUBLE) FROM ({query}))
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE ({keys}))))"""


_BASE_PREFIX = "CASE subset WHEN 'authorized' THEN 'auth_' WHEN 'declined' THEN 'hist_' ELSE 'new_' END"
_PREFIX = """CASE subset WHEN 'authorized' THEN 'auth_cardf_' WHEN 'historical' THEN 'hist_cardf_'
    WHEN 'recent' THEN 'hist_last2_' ELSE 'new_cardf_' END"""

_FEATURE_FAMILIES = [
    cells(behaviour.BASE_STATS, f"{_BASE_PREFIX} || name", "subset, card_id"),
    cells(behaviour.ACTIVITY_DIVERSITY, f"{_PREFIX} || name", "subset, card_id"),
    cells(behaviour.AMOUNT_DISTRIBUTION, f"{_PREFIX} || name", "subset, card_id"),
    cells(behaviour.DECAYED_SPEND, f"{_PREFIX} || name", "subset, card_id"),
    cells(lifecycle.HISTORY_LIFECYCLE, "'hist_cardf_' || name"),
    cells(lifecycle.NEW_LIFECYCLE, "'new_cardf_' || name"),
    cells(lifecycle.PRE_ACTIVATION_SPEND, "'new_cardf_' || name"),
    cells(behaviour.RECENT_FEATURES, "'hist_last2_' || name"),
    cells(SPREAD_OF_VARIETY, "'hist_levelAB_' || name"),
    cells(SPREAD_OF_TOTALS, "'hist_levelAB_' || name"),
    cells(profiles.PROFILE_FEATURES),
    cells(profiles.OUTLIER_RATES),
    cells(lifecycle.LIFETIME_VALUE),
    cells("SELECT card_id, target FROM train_cards"),
]

FEATURE_CELLS = f"""
WITH levels AS ({CATEGORY_LEVELS}),
pivots AS (
    SELECT card_id, {_PREFIX} || dimension AS stem, replace(CAST(level AS VARCHAR), '-', 'm') AS label, dimension,
        coalesce(purchases, 0) AS purchases, coalesce(day_share, 0) AS day_share
    FROM (SELECT DISTINCT subset, card_id FROM levels)
    JOIN (SELECT DISTINCT subset, dimension, level FROM levels) USING (subset)
    LEFT JOIN levels USING (subset, card_id, dimension, level)
)
SELECT card_id, split, feature, value
FROM (
    {" UNION ALL ".join(_FEATURE_FAMILIES)}
    UNION ALL SELECT card_id, stem || '_cnt_pivot_' || label, purchases FROM pivots
    UNION ALL SELECT card_id, stem || '_day_nunique_pct_' || label, day_share FROM pivots WHERE dimension <> 'weekend'
) JOIN {CARDS} USING (card_id)
WHERE feature <> 'hist_last2_month_diff_mean' AND NOT contains(feature, 'subsector_id_cnt_')
"""

SPLIT_DISTANCES = f"""
WITH counts AS (
    SELECT feature, if(isinf(value), value, round_even(value, 6) + 0) AS value,
        count(*) FILTER (split = 'train') AS train, count(*) FILTER (split = 'test') AS test
    FROM ({FEATURE_CELLS}) WHERE feature NOT IN ('target', 'outliers') GROUP BY ALL
), shares AS (
    SELECT *,
        sum(train) OVER up_to / nullif(sum(train) OVER whole, 0)
        - sum(test) OVER up_to / nullif(sum(test) OVER whole, 0) AS gap
    FROM counts WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, CAST(sum(train) AS BIGINT) AS train_count, CAST(sum(test) AS BIGINT) AS test_count,
    1 - train_count / (SELECT nullif(count(*), 0) FROM train_cards) AS train_null_share,
    1 - test_count / (SELECT nullif(count(*), 0) FROM test_cards) AS test_null_share,
    max(abs(gap)) AS distance
FROM shares GROUP BY feature
"""

LABELS = """(
    SELECT 'all' AS task, card_id, 'train' AS split, target AS label FROM train_cards
    UNION ALL SELECT 'normal', card_id, 'train', target FROM train_cards WHERE target >= -30
    UNION ALL SELECT 'outlier', card_id, 'train', CAST(target < -30 AS INTEGER) FROM train_cards
    UNION ALL SELECT unnest(['all', 'normal', 'outlier']), card_id, 'test', NULL FROM test_cards
)"""

TRAINING_TASKS = f"""
WITH ratios AS (
    SELECT subset, card_id, coalesce(count(*) / nullif(count(DISTINCT installments), 0), 'inf') AS ratio
    FROM {select_subsets("new", "recent")} GROUP BY subset, card_id
), capped AS (
    SELECT subset, card_id,
        if(isinf(ratio), max(if(isinf(ratio), -99, ratio)) OVER (PARTITION BY split), ratio) AS ratio
    FROM ratios JOIN {CARDS} USING (card_id)
)
SELECT task, l.card_id, split, n.ratio AS new_ratio, r.ratio AS recent_ratio, label
FROM {LABELS} l
LEFT JOIN capped n ON n.card_id = l.card_id AND n.subset = 'new'
LEFT JOIN capped r ON r.card_id = l.card_id AND r.subset = 'recent'
"""
