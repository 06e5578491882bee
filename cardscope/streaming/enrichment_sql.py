"""Batch equivalent of the purchase enrichment streaming job, in DuckDB SQL."""

from cardscope.plans.card_lifecycle_sql import HISTORY_END_DATES
from cardscope.plans.purchases_sql import CARDS, DEDUPLICATED_MERCHANTS, RESTORED_AMOUNT

ENRICHED_NEW_PURCHASES = f"""
SELECT txn_id, card_id, merchant_id, {RESTORED_AMOUNT} AS amount,
    CAST(CAST(purchase_date AS DATE) - activation AS INTEGER) AS days_since_activation, reference_day,
    most_recent_sales_range, most_recent_purchases_range, category_4
FROM new_transactions
LEFT JOIN {CARDS} USING (card_id)
LEFT JOIN {HISTORY_END_DATES} USING (card_id)
LEFT JOIN {DEDUPLICATED_MERCHANTS} USING (merchant_id)
"""
