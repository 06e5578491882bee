"""DuckDB reference queries for the card behaviour features."""

from cardscope.plans.purchases_sql import (
    DAY_COLUMN,
    DECAY_TAGS,
    render_each,
    select_subsets,
)

_MAIN_SUBSETS = select_subsets("historical", "authorized", "new")

# Adjusted skewness of column {0}, computed from its deviations {0}_dev because DuckDB's built-in loses precision.
SKEWNESS_TEMPLATE = """CASE WHEN count({0}) < 3 THEN NULL WHEN min({0}) = max({0}) THEN 0
        ELSE avg(pow({0}_dev, 3)) / pow(avg(pow({0}_dev, 2)), 1.5)
            * sqrt(count({0}) * (count({0}) - 1)) / (count({0}) - 2) END"""
_SUMMARY_STATS_TEMPLATE = "avg({0}) AS {0}_mean, max({0}) AS {0}_max, min({0}) AS {0}_min, stddev_samp({0}) AS {0}_std"
_SHAPE_STATS_TEMPLATE = f"""avg({{0}}) AS {{0}}_mean, min({{0}}) AS {{0}}_min, max({{0}}) AS {{0}}_max,
    stddev_samp({{0}}) AS {{0}}_std, {SKEWNESS_TEMPLATE} AS {{0}}_skew"""
_DEVIATION_TEMPLATE = "{0} - avg({0}) OVER (PARTITION BY subset, card_id) AS {0}_dev"
_CATEGORY_MEAN_TEMPLATE = "CASE WHEN {0} IS NOT NULL THEN avg(purchase_amount) OVER (PARTITION BY subset, {0}) END AS {0}_amount"

BASE_STATS = f"""
WITH parts AS (
    SELECT *, {render_each("CAST({0}(purchase_date) AS INTEGER) AS {0}", ["month", "hour", "weekofyear"])},
        isodow(purchase_date) - 1 AS dayofweek,
        purchase_amount / installments AS price,
        purchase_amount * month_diff AS duration,
        purchase_amount / nullif(month_diff, 0) AS amount_month_ratio,
        {render_each(_CATEGORY_MEAN_TEMPLATE, ["category_2", "category_3"])}
    FROM {select_subsets("authorized", "declined", "new")}
), centred AS (
    SELECT *, {render_each(_DEVIATION_TEMPLATE, ["duration", "amount_month_ratio"])}
    FROM parts
)
SELECT subset, card_id,
    {render_each("avg({0}) AS {0}_mean", ["category_1", "category_2", "category_3"])},
    {_SUMMARY_STATS_TEMPLATE.format("installments")},
    {render_each("count(DISTINCT {0}) AS {0}_nunique, " + _SUMMARY_STATS_TEMPLATE, ["month_lag", "month", "hour", "weekofyear"])},
    count(DISTINCT dayofweek) AS dayofweek_nunique, avg(dayofweek) AS dayofweek_mean,
    avg(CAST(dayofweek >= 5 AS INTEGER)) AS weekend_mean,
    count(DISTINCT year(purchase_date)) AS year_nunique,
    count(*) AS card_id_size, count(*) AS card_id_count,
    {render_each("CAST(floor(epoch({0}(purchase_date))) AS BIGINT) AS purchase_date_{0}", ["max", "min"])},
    {_SUMMARY_STATS_TEMPLATE.format("price")},
    {render_each(_SHAPE_STATS_TEMPLATE, ["duration", "amount_month_ratio"])},
    avg(category_2_amount) AS category_2_mean_mean, avg(category_3_amount) AS category_3_mean_mean
FROM centred GROUP BY subset, card_id
"""

_DISTINCT_COUNT_TEMPLATE = """count(DISTINCT {0}) AS card_id_{0}_nunique,
    coalesce(count(*) / nullif(count(DISTINCT {0}), 0), 'inf') AS card_id_cnt_divide_{0}_nunique"""
_DISTINCT_COUNT_COLUMNS = (
    "state_id",
    "city_id",
    "installments",
    "merchant_id",
    "merchant_category_id",
)

ACTIVITY_DIVERSITY = f"""
SELECT subset, card_id, count(*) AS card_id_cnt,
    avg(month_diff) AS month_diff_mean, median(month_diff) AS month_diff_median,
    {render_each(_DISTINCT_COUNT_TEMPLATE, ["category_1", "category_2", "category_3", *_DISTINCT_COUNT_COLUMNS, "subsector_id", "month_lag", DAY_COLUMN])}
FROM {_MAIN_SUBSETS} GROUP BY subset, card_id
"""

_AMOUNT_MOMENTS = render_each(
    "{}(purchase_amount) AS card_id_purchase_amount_{}",
    [("sum", "sum"), ("avg", "mean"), ("stddev_samp", "std"), ("median", "median")],
)
_PER_MILLE_QUANTILE_TEMPLATE = (
    "list_sort(list(purchase_amount))[count(*) * {} // 1000 + 1]"
)

AMOUNT_DISTRIBUTION = f"""
SELECT subset, card_id, {_AMOUNT_MOMENTS},
    max(purchase_amount) AS card_id_purchase_amount_max, min(purchase_amount) AS card_id_purchase_amount_min,
    max(purchase_amount) - min(purchase_amount) AS card_id_purchase_amount_range,
    {_PER_MILLE_QUANTILE_TEMPLATE.format(975)} - {_PER_MILLE_QUANTILE_TEMPLATE.format(25)} AS card_id_purchase_amount_range2,
    {_PER_MILLE_QUANTILE_TEMPLATE.format(250)} AS purchase_amount_25_quantile,
    {_PER_MILLE_QUANTILE_TEMPLATE.format(750)} AS purchase_amount_75_quantile
FROM {_MAIN_SUBSETS} GROUP BY subset, card_id
"""


def _decayed_sums(*tags: str) -> str:
    template = (
        "sum(purchase_amount * pow(0.{1}e0, age)) AS card_id_purchase_amount_{0}_sum"
    )
    return render_each(template, [(tag, tag[-2:]) for tag in tags])


DECAYED_SPEND = f"""
SELECT subset, card_id, CAST(coalesce(sum(installments), 0) AS BIGINT) AS card_id_installments_sum,
    {_decayed_sums(*DECAY_TAGS)}
FROM {_MAIN_SUBSETS} GROUP BY subset, card_id
"""

RECENT_FEATURES = f"""
SELECT card_id, count(*) AS card_id_cnt,
    avg(authorized_flag) AS card_id_isau_mean, CAST(sum(authorized_flag) AS BIGINT) AS card_id_isau_sum,
    avg(month_diff) AS month_diff_mean,
    {render_each(_DISTINCT_COUNT_TEMPLATE, [*_DISTINCT_COUNT_COLUMNS, DAY_COLUMN])},
    {_AMOUNT_MOMENTS},
    {_decayed_sums("ddgd_98", "wdgd_96", "mdgd_90", "mdgd_80")}
FROM {select_subsets("recent")} GROUP BY card_id
"""
