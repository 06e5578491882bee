"""DuckDB reference queries for the card profile and outlier features."""

from cardscope.plans.card_lifecycle_sql import safe_divide
from cardscope.plans.purchases_sql import CARDS, RESTORED_AMOUNT, render_each, union
from cardscope.sources.schemas import CARD_CATEGORICAL_COLUMNS, PURCHASE_TABLES

_TENURE_TEMPLATE = f"CAST(elapsed_time AS BIGINT) * {{0}} AS days_{{0}}, {safe_divide('{0}', 'elapsed_time')} AS days_{{0}}_ratio"

PROFILE_FEATURES = f"""
SELECT card_id, feature_1, feature_2, feature_3,
    CAST(coalesce(year(activation), 0) AS INTEGER) AS year,
    {render_each("CAST({0}(activation) AS INTEGER) AS {0}", ["month", "dayofyear", "weekofyear"])},
    CAST(DATE '2018-03-01' - activation AS INTEGER) AS elapsed_time,
    {render_each(_TENURE_TEMPLATE, CARD_CATEGORICAL_COLUMNS)},
    CAST(feature_1 AS BIGINT) + feature_2 + feature_3 AS feature_sum, feature_sum / 3 AS feature_mean,
    list_max(classes) AS feature_max, list_min(classes) AS feature_min, list_stddev_samp(classes) AS feature_var
FROM (SELECT *, [feature_1, feature_2, feature_3] AS classes FROM {CARDS})
"""

_OUTLIER_RATE_TEMPLATE = "(SELECT avg(CAST(t.target < -30 AS INTEGER)) FROM train_cards t WHERE t.{0} = c.{0}) AS {0}_outliers_mean"

OUTLIER_RATES = f"SELECT card_id, CAST(target < -30 AS INTEGER) AS outliers, {render_each(_OUTLIER_RATE_TEMPLATE, CARD_CATEGORICAL_COLUMNS)} FROM {CARDS} c"

OUTLIER_COHORTS = union(
    f"""
    SELECT CAST(target < -30 AS INTEGER) AS outliers, '{{0}}' AS source,
        count(DISTINCT c.card_id) AS cards, count(DISTINCT p.card_id) AS active_cards,
        count(txn_id) / cards AS mean_purchases, coalesce(sum({RESTORED_AMOUNT}), 0) / cards AS mean_amount
    FROM train_cards c LEFT JOIN {{1}} p ON p.card_id = c.card_id GROUP BY outliers""",
    PURCHASE_TABLES.items(),
)
