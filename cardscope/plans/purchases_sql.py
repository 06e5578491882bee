"""DuckDB SQL query for the expanded purchases, plus fragments shared by the other SQL modules."""

PURCHASES = """(
    SELECT 'historical' AS source, * FROM historical_transactions
    UNION ALL SELECT 'new', * FROM new_transactions
)"""

CARDS = """(
    SELECT *, CAST(first_active_month || '-01' AS DATE) AS activation
    FROM (SELECT 'train' AS split, * FROM train_cards UNION ALL BY NAME SELECT 'test' AS split, * FROM test_cards)
)"""

DEDUPLICATED_MERCHANTS = "(SELECT * FROM merchants QUALIFY row_order = min(row_order) OVER (PARTITION BY merchant_id))"

RESTORED_AMOUNT = (
    "round_even(round_even(purchase_amount / 0.00150265118e0 + 497.06e0, 8), 0)"
)

DAY_COLUMN = "purchase_date_floorday"

DECAY_TAGS = ("ddgd_98", "ddgd_99", "wdgd_96", "wdgd_97", "mdgd_90", "mdgd_80")

CLEANED_PURCHASES = f"""(
    SELECT source, txn_id, card_id, coalesce(merchant_id, 'M_none') AS merchant_id,
        CAST(authorized_flag = 'Y' AS INTEGER) AS authorized_flag,
        CAST(category_1 = 'Y' AS INTEGER) AS category_1,
        CAST(coalesce(category_2, 1) AS INTEGER) AS category_2,
        CASE coalesce(category_3, 'A') WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 END AS category_3,
        CASE WHEN installments = 0 THEN 1 WHEN installments NOT IN (-1, 999) THEN installments END AS installments,
        city_id, state_id, merchant_category_id, subsector_id, month_lag,
        {RESTORED_AMOUNT} AS purchase_amount,
        purchase_date,
        CAST(purchase_date AS DATE) AS purchase_date_floorday,
        month_lag + floor(epoch(TIMESTAMP '2019-01-01' - purchase_date) / (30 * 86400)) AS month_diff,
        date_diff('day', purchase_date, max(purchase_date) OVER (PARTITION BY source, card_id)) AS age
    FROM {PURCHASES}
)"""


def render_each(template: str, items, separator: str = ",\n    ") -> str:
    """Format ``template`` with each item, unpacking tuples, and join the results with ``separator``."""
    return separator.join(
        template.format(*(item if isinstance(item, tuple) else (item,)))
        for item in items
    )


def union(template: str, items) -> str:
    return render_each(template, items, "\n    UNION ALL ")


def select_subsets(*names: str) -> str:
    """Build a subquery for the cleaned purchases in the given subsets, labelled in the ``subset`` column."""
    conditions = {
        "historical": "source = 'historical'",
        "authorized": "source = 'historical' AND authorized_flag = 1",
        "declined": "source = 'historical' AND authorized_flag <> 1",
        "recent": "source = 'historical' AND month_lag >= -2",
        "new": "source = 'new'",
    }
    union_sql = union(
        "SELECT '{}' AS subset, * FROM cleaned WHERE {}",
        [(name, conditions[name]) for name in names],
    )
    return f"(WITH cleaned AS {CLEANED_PURCHASES} {union_sql})"


_TIME_SPANS_TEMPLATE = """CAST({1} AS INTEGER) AS purchase_day_{0},
    CAST(floor({1} / 7) AS INTEGER) AS purchase_week_{0},
    CAST(floor({1} / 30) AS INTEGER) AS purchase_month_{0}"""

EXPANDED_PURCHASES = f"""
SELECT * EXCLUDE (purchase_date_floorday, month_diff, age, tenure, gap),
    {render_each("CAST({0}(purchase_date) AS INTEGER) AS {0}", ["year", "month", "day", "hour", "weekofyear"])},
    CAST(isodow(purchase_date) - 1 AS INTEGER) AS dayofweek,
    CAST(isodow(purchase_date) >= 6 AS INTEGER) AS weekend,
    {render_each(_TIME_SPANS_TEMPLATE, [("since_active_day", "tenure"), ("since_reference_day", "age"), ("diff", "gap")])},
    {render_each("purchase_amount * pow(0.{1}e0, age) AS purchase_amount_{0}", [(tag, tag[-2:]) for tag in DECAY_TAGS])}
FROM (
    SELECT p.*, date_diff('day', activation, purchase_date_floorday) AS tenure,
        purchase_date_floorday - lag(purchase_date_floorday)
            OVER (PARTITION BY source, p.card_id ORDER BY purchase_date, txn_id) AS gap
    FROM {CLEANED_PURCHASES} p LEFT JOIN {CARDS} c ON p.card_id = c.card_id
)
"""
