"""Batch equivalents of the card activity streaming jobs, in DuckDB SQL."""

from cardscope.plans.purchases_sql import RESTORED_AMOUNT, render_each

_HISTORY_SUBQUERY = f"(SELECT *, {RESTORED_AMOUNT} AS amount, CAST(purchase_date AS DATE) AS purchase_day FROM historical_transactions)"

CARD_TOTALS = f"""
SELECT card_id, count(*) AS purchases, count(*) FILTER (authorized_flag = 'Y') AS authorized,
    sum(amount) AS amount_sum, avg(amount) AS amount_mean, min(amount) AS amount_min, max(amount) AS amount_max,
    stddev_samp(amount) AS amount_std, min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
FROM {_HISTORY_SUBQUERY} GROUP BY card_id
"""

DECAYED_SPEND = f"""
SELECT card_id, last_day,
    {render_each("sum(amount * pow(0.{0}e0, last_day - purchase_day)) AS spend_{0}", [99, 98, 97, 96, 90, 80])}
FROM (SELECT *, max(purchase_day) OVER (PARTITION BY card_id) AS last_day FROM {_HISTORY_SUBQUERY}) GROUP BY card_id, last_day
"""

MONTHLY_ACTIVITY = f"""
SELECT card_id, CAST(date_trunc('month', purchase_day) AS DATE) AS month_start, count(*) AS purchases,
    sum(amount) AS amount_sum, count(DISTINCT purchase_day) AS active_days,
    count(DISTINCT merchant_id) AS merchant_count
FROM {_HISTORY_SUBQUERY} GROUP BY card_id, month_start
"""
