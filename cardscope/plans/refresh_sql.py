"""DuckDB SQL query that fully recomputes the card totals from historical and new purchases."""

from cardscope.plans.purchases_sql import RESTORED_AMOUNT, PURCHASES

CARD_TOTALS = f"""
SELECT card_id, count(*) AS purchases, sum(amount) AS amount_sum, avg(amount) AS amount_mean,
    stddev_samp(amount) AS amount_std, min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
    CASE WHEN min(source) = 'new' THEN 'inserted' WHEN max(source) = 'new' THEN 'updated' ELSE 'unchanged' END AS status
FROM (SELECT *, {RESTORED_AMOUNT} AS amount FROM {PURCHASES}) GROUP BY card_id
"""
