"""DuckDB SQL for the general preprocessing steps."""

from cardscope.plans.purchases_sql import CARDS, RESTORED_AMOUNT, PURCHASES, union
from cardscope.sources.schemas import CARD_COLUMNS, MERCHANT_NUMERIC_COLUMNS

_AMOUNTS = f"(SELECT source, txn_id, {RESTORED_AMOUNT} AS amount FROM {PURCHASES})"

SCALED_MERCHANT_MEASURES = union(
    """
    SELECT row_order, '{0}' AS column_name,
        if(lo = hi, x - x, (x - lo) / nullif(hi - lo, 0)) AS normalized,
        if(lo = hi, x - x, (x - avg(x) OVER ()) / nullif(stddev_pop(x) OVER (), 0)) AS standardized
    FROM (
        SELECT *, min(x) OVER () AS lo, max(x) OVER () AS hi
        FROM (SELECT row_order, if(isfinite(CAST({0} AS DOUBLE)), CAST({0} AS DOUBLE), NULL) AS x FROM merchants)
    )""",
    MERCHANT_NUMERIC_COLUMNS,
)

BINNED_AMOUNTS = f"""
WITH fitted AS (
    SELECT list_distinct([sorted[len(sorted) * k // 10 + 1] FOR k IN range(1, 10)]) AS edges
    FROM (SELECT list(amount ORDER BY amount) AS sorted FROM {_AMOUNTS} WHERE source = 'historical')
)
SELECT source, txn_id, amount, CAST(len([e FOR e IN edges IF e <= amount]) AS INTEGER) AS bin,
    list_max([e FOR e IN edges IF e <= amount]) AS lower_edge, list_min([e FOR e IN edges IF e > amount]) AS upper_edge
FROM (SELECT *, (SELECT edges FROM fitted) AS edges FROM {_AMOUNTS})
"""

_INDICATORS_TEMPLATE = f"""
    SELECT card_id, split, '{{1}}' AS column_name, CAST({{1}} AS VARCHAR) AS level,
        {{0}} AS column_place, dense_rank() OVER (ORDER BY {{1}}) AS level_place
    FROM {CARDS} WHERE {{1}} IS NOT NULL"""

ONE_HOT_CARDS = f"""
SELECT *, max(slot) OVER () + 1 AS width
FROM (
    SELECT card_id, split, column_name, level,
        CAST(dense_rank() OVER (ORDER BY column_place, level_place) - 1 AS INTEGER) AS slot
    FROM ({union(_INDICATORS_TEMPLATE, enumerate(CARD_COLUMNS))})
)
"""

COMPLETE_PURCHASES = """
SELECT * FROM historical_transactions
WHERE COLUMNS(*) IS NOT NULL AND installments NOT IN (-1, 999)
    AND -1 NOT IN (city_id, state_id, merchant_category_id, subsector_id)
"""

IQR_OUTLIERS = f"""
WITH fences AS (
    SELECT source, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
    FROM {_AMOUNTS} GROUP BY source
)
SELECT source, txn_id, amount, amount < lo OR amount > hi AS is_outlier,
    least(greatest(amount, lo), hi) AS capped_amount
FROM {_AMOUNTS} JOIN fences USING (source)
"""
