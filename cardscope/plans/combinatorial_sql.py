"""DuckDB reference queries for the cross sums, segment statistics and combinatorial tables."""

from cardscope.plans.card_behaviour_sql import SKEWNESS_TEMPLATE
from cardscope.plans.encoded_tables_sql import (
    ENCODED_CARDS,
    ENCODED_PURCHASES,
    ENRICHED_STAGE,
)
from cardscope.plans.feature_table_sql import cells
from cardscope.plans.purchases_sql import CARDS, render_each

CROSS_SUMS = f"""
SELECT card_id, category, level, fsum(purchase_amount) AS purchase_amount,
    CAST(coalesce(sum(installments), 0) AS BIGINT) AS installments
FROM ({ENCODED_PURCHASES}) UNPIVOT (level FOR category IN (
    authorized_flag, category_1, category_2, category_3, city_id, state_id, subsector_id, merchant_category_id,
    month_lag, purchase_month, purchase_hour_section, purchase_day
))
WHERE card_id IN (SELECT card_id FROM {CARDS}) GROUP BY card_id, category, level
"""

ID_COLUMNS = (
    "merchant_id",
    "merchant_category_id",
    "state_id",
    "subsector_id",
    "city_id",
)
_NUMERIC_COLUMNS = """
    authorized_flag category_1 category_2 category_3 installments month_lag purchase_amount
    purchase_month purchase_hour_section purchase_day purchase_month_diff purchase_day_diff
    most_recent_sales_range most_recent_purchases_range category_4
""".split()
_STATISTICS_TEMPLATE = f"""count(DISTINCT {{0}}) AS {{0}}_nunique, avg({{0}}) AS {{0}}_mean,
    min({{0}}) AS {{0}}_min, max({{0}}) AS {{0}}_max, var_samp({{0}}) AS {{0}}_var,
    {SKEWNESS_TEMPLATE} AS {{0}}_skew, CAST(coalesce(sum({{0}}), 0) AS {{1}}) AS {{0}}_sum"""

SEGMENT_EXPR = "unnest(['all', if(month_lag < 0, 'hist', 'new')]) AS segment"

SEGMENT_STATS = f"""
SELECT card_id, segment,
    {render_each(_STATISTICS_TEMPLATE, [(name, "DOUBLE" if name == "purchase_amount" else "BIGINT") for name in _NUMERIC_COLUMNS])},
    {render_each("count(DISTINCT {0}) AS {0}_nunique", ID_COLUMNS)},
    count(*) AS card_id_size, count(card_id) AS card_id_count
FROM (
    SELECT *, {render_each("{0} - avg({0}) OVER (PARTITION BY card_id, segment) AS {0}_dev", _NUMERIC_COLUMNS)}
    FROM (SELECT *, {SEGMENT_EXPR} FROM ({ENRICHED_STAGE}))
) GROUP BY card_id, segment
"""

CROSS_CELLS = cells(
    CROSS_SUMS, "concat_ws('&', category, level, name)", "card_id, category, level"
)

NONZERO_CELLS = f"""
SELECT card_id, split, feature, value
FROM (
    {cells(ENCODED_CARDS, keys="card_id, split")}
    UNION ALL {CROSS_CELLS}
    UNION ALL {cells(SEGMENT_STATS, "name || if(segment = 'all', '', '_' || segment)", "card_id, segment")}
) JOIN {CARDS} USING (card_id)
WHERE abs(value) > 1e-9
"""

_SEGMENT_FEATURES = [
    *(
        f"{name}_{statistic}"
        for name in _NUMERIC_COLUMNS
        for statistic in "nunique mean min max var skew sum".split()
    ),
    *(f"{name}_nunique" for name in ID_COLUMNS),
    "card_id_size",
    "card_id_count",
]

FEATURE_NAMES = f"""
SELECT unnest(['first_active_month', 'feature_1', 'feature_2', 'feature_3']) AS feature
UNION SELECT feature FROM ({CROSS_CELLS})
UNION SELECT unnest([name, name || '_hist', name || '_new']) FROM (SELECT unnest({_SEGMENT_FEATURES}) AS name)
"""

SPARSITY = f"""
SELECT row_count, features + 2 AS column_count, row_count * (features + 1) - filled AS zero_cells,
    zero_cells / nullif(row_count * column_count, 0) AS sparsity
FROM (
    SELECT (SELECT count(*) FROM train_cards) AS row_count,
        (SELECT count(*) FROM ({FEATURE_NAMES})) AS features,
        (SELECT count(*) FROM ({NONZERO_CELLS}) WHERE split = 'train') AS filled
)
"""
