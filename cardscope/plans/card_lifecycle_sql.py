"""DuckDB reference queries for the card lifecycle features."""

from cardscope.plans.purchases_sql import CARDS, CLEANED_PURCHASES, select_subsets


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a SQL division that returns signed infinity on division by zero, or null if the result is undefined."""
    return f"""nullif(CASE WHEN ({denominator}) = 0 THEN ({numerator}) * CAST('inf' AS DOUBLE)
        ELSE ({numerator}) / nullif({denominator}, 0) END, 'nan')"""


def _days_between(end: str, start: str) -> str:
    return f"CAST(floor((epoch({end}) - epoch({start})) / 86400) AS INTEGER)"


def _card_activity_spans(subset: str) -> str:
    return f"""(
    SELECT card_id, count(*) AS n, sum(authorized_flag) AS approved,
        min(purchase_date_floorday) AS first_day, max(purchase_date_floorday) AS last_day,
        min(month_lag) AS least_lag, max(month_lag) AS greatest_lag
    FROM {select_subsets(subset)} GROUP BY card_id
) LEFT JOIN {CARDS} USING (card_id)"""


HISTORY_LIFECYCLE = f"""
SELECT card_id, approved / n AS card_id_isau_mean, CAST(approved AS BIGINT) AS card_id_isau_sum,
    {_days_between("first_day", "activation")} AS first_to_activation_day,
    {_days_between("last_day", "activation")} AS activation_to_reference_day,
    {_days_between("last_day", "first_day")} AS first_to_reference_day,
    {_days_between("DATE '2018-03-01'", "last_day")} AS reference_day_to_now,
    {_days_between("DATE '2018-03-01'", "first_day")} AS first_day_to_now,
    least_lag AS card_id_month_lag_min,
    CASE WHEN first_day < activation THEN 1 ELSE 0 END AS is_purchase_before_activation,
    first_to_reference_day / (activation_to_reference_day + 0.01e0)
        AS first_to_reference_day_divide_activation_to_reference_day,
    first_to_reference_day / n AS days_per_count
FROM {_card_activity_spans("historical")}
"""

HISTORY_END_DATES = "(SELECT card_id, max(purchase_date) AS reference_day FROM historical_transactions GROUP BY card_id)"

NEW_LIFECYCLE = f"""
SELECT card_id,
    {_days_between("first_day", "reference_day")} AS reference_day_to_first_day,
    {_days_between("last_day", "reference_day")} AS reference_day_to_last_day,
    {_days_between("last_day", "first_day")} AS first_to_last_day,
    {_days_between("first_day", "activation")} AS activation_to_first_day,
    {_days_between("last_day", "activation")} AS activation_to_last_day,
    {_days_between("DATE '2018-05-01'", "CAST(reference_day AS DATE)")} AS reference_day_to_now,
    {_days_between("DATE '2018-05-01'", "first_day")} AS first_day_to_now,
    greatest_lag AS card_id_month_lag_max,
    first_to_last_day / (reference_day_to_last_day + 0.01e0) AS first_to_last_day_divide_reference_to_last_day,
    first_to_last_day / n AS days_per_count
FROM {_card_activity_spans("new")} LEFT JOIN {HISTORY_END_DATES} USING (card_id)
"""

PRE_ACTIVATION_SPEND = f"""
SELECT card_id, nullif(count(early), 0) AS card_id_part_cnt,
    sum(early) AS card_id_part_purchase_amount_sum, avg(early) AS card_id_part_purchase_amount_mean,
    sum(early) / (0.01 + sum(purchase_amount)) AS card_id_part_purchase_amount_sum_percent
FROM (
    SELECT *, CASE WHEN purchase_date < activation THEN purchase_amount END AS early
    FROM {select_subsets("new")} LEFT JOIN {CARDS} USING (card_id)
) GROUP BY card_id
"""

LIFETIME_VALUE = f"""
WITH totals AS (
    SELECT subset, card_id, count(*) AS n, sum(purchase_amount) AS amount, avg(month_diff) AS months,
        CAST(coalesce(sum(installments), 0) AS BIGINT) AS parts
    FROM {select_subsets("new", "historical", "declined", "authorized")} GROUP BY subset, card_id
)
SELECT c.card_id, d.n + n.n AS card_id_total, d.n + n.n AS card_id_cnt_total, n.n / d.n AS card_id_cnt_ratio,
    h.amount + n.amount AS purchase_amount_total,
    {safe_divide("n.amount", "h.amount")} AS purchase_amount_ratio,
    {safe_divide("n.months", "h.months")} AS month_diff_ratio,
    n.parts + a.parts AS installments_total,
    {safe_divide("n.parts", "a.parts")} AS installments_ratio,
    {safe_divide("h.amount + n.amount", "n.parts + a.parts")} AS price_total,
    {safe_divide("n.n * n.amount", "n.months")} AS new_CLV,
    {safe_divide("d.n * h.amount", "h.months")} AS hist_CLV,
    {safe_divide("new_CLV", "hist_CLV")} AS CLV_ratio
FROM {CARDS} c
LEFT JOIN totals n ON n.card_id = c.card_id AND n.subset = 'new'
LEFT JOIN totals h ON h.card_id = c.card_id AND h.subset = 'historical'
LEFT JOIN totals d ON d.card_id = c.card_id AND d.subset = 'declined'
LEFT JOIN totals a ON a.card_id = c.card_id AND a.subset = 'authorized'
"""

PURCHASE_GAPS = f"""
SELECT source, card_id, count(gap) AS gaps, avg(gap) AS mean_gap, stddev_samp(gap) AS std_gap,
    CAST(max(gap) AS INTEGER) AS max_gap
FROM (
    SELECT source, card_id, purchase_date_floorday - lag(purchase_date_floorday)
        OVER (PARTITION BY source, card_id ORDER BY purchase_date) AS gap
    FROM {CLEANED_PURCHASES}
) GROUP BY source, card_id
"""
