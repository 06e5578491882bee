"""DuckDB SQL for the encoded cards, merchants and purchases."""

from cardscope.plans.purchases_sql import CARDS, PURCHASES, render_each
from cardscope.sources.schemas import (
    MERCHANT_CATEGORICAL_COLUMNS,
    MERCHANT_NUMERIC_COLUMNS,
)

_ORDINAL_CODE_TEMPLATE = (
    "CAST(dense_rank() OVER (ORDER BY {} NULLS LAST) - 1 AS INTEGER)"
)
_TEXT_CODE_TEMPLATE = _ORDINAL_CODE_TEMPLATE.format("coalesce({0}, '-1')") + " AS {0}"
_CAPPED_COLUMNS = ("avg_purchases_lag3", "avg_purchases_lag6", "avg_purchases_lag12")

ENCODED_CARDS = f"""
SELECT card_id, split, {_ORDINAL_CODE_TEMPLATE.format("first_active_month")} AS first_active_month,
    feature_1, feature_2, feature_3, target
FROM {CARDS}
"""

CLEAN_MERCHANTS = f"""
WITH with_cap AS (SELECT *, max(greatest({render_each("if(isinf({0}), -99, {0})", _CAPPED_COLUMNS)})) OVER () AS cap FROM merchants),
capped AS (SELECT * REPLACE ({render_each("if(isinf({0}), cap, {0}) AS {0}", _CAPPED_COLUMNS)}) FROM with_cap)
SELECT merchant_id, coalesce(merchant_group_id, -1) AS merchant_group_id,
    {render_each(_TEXT_CODE_TEMPLATE, MERCHANT_CATEGORICAL_COLUMNS)},
    {render_each("coalesce({0}, avg({0}) OVER ()) AS {0}", MERCHANT_NUMERIC_COLUMNS)}
FROM capped QUALIFY row_order = min(row_order) OVER (PARTITION BY merchant_id)
"""

ENCODED_PURCHASES = f"""
SELECT source, txn_id, card_id, coalesce(merchant_id, '-1') AS merchant_id,
    {render_each(_TEXT_CODE_TEMPLATE, ["authorized_flag", "category_1"])},
    CAST(coalesce(category_2, -1) AS INTEGER) AS category_2,
    {_TEXT_CODE_TEMPLATE.format("category_3")},
    {render_each("coalesce({0}, -1) AS {0}", ["city_id", "state_id", "subsector_id", "merchant_category_id"])},
    installments, month_lag, purchase_amount,
    {_ORDINAL_CODE_TEMPLATE.format("strftime(purchase_date, '%Y-%m')")} AS purchase_month,
    CAST(hour(purchase_date) // 6 AS INTEGER) AS purchase_hour_section,
    CAST(isodow(purchase_date) >= 6 AS INTEGER) AS purchase_day
FROM {PURCHASES}
"""

ENRICHED_STAGE = f"""
SELECT p.*, {", ".join(MERCHANT_CATEGORICAL_COLUMNS)},
    {render_each("{0} - lag({0}) OVER in_file AS {0}_diff", ["purchase_month", "purchase_day"])}
FROM ({ENCODED_PURCHASES}) p LEFT JOIN ({CLEAN_MERCHANTS}) m ON m.merchant_id = p.merchant_id
WINDOW in_file AS (PARTITION BY card_id ORDER BY source DESC, txn_id)
"""

ENRICHED_PURCHASES = f"""
SELECT source, txn_id, card_id, merchant_id, {", ".join(MERCHANT_CATEGORICAL_COLUMNS)},
    purchase_month, purchase_day, purchase_month_diff, purchase_day_diff
FROM ({ENRICHED_STAGE})
"""
