"""DuckDB SQL queries for the second-order features."""

from cardscope.plans.purchases_sql import DAY_COLUMN, render_each, select_subsets


def _summarize_across_levels(features: list[tuple[str, str, str]]) -> str:
    """Build a query for the per-card mean, max and stddev of each ``(dimension, name, aggregate)`` feature."""
    template = """LEFT JOIN (
        SELECT card_id, avg(x) AS {0}_{1}_mean, max(x) AS {0}_{1}_max, stddev_samp(x) AS {0}_{1}_std
        FROM (SELECT card_id, {2} AS x FROM history WHERE {0} IS NOT NULL GROUP BY card_id, {0}) GROUP BY card_id
    ) USING (card_id)"""
    return f"""
    WITH history AS {select_subsets("historical")}
    SELECT * FROM (SELECT DISTINCT card_id FROM history) {render_each(template, features, " ")}"""


_DISTINCT_COLUMNS_BY_DIMENSION = {
    "month_lag": f"state_id city_id subsector_id merchant_category_id merchant_id {DAY_COLUMN}",
    "subsector_id": f"merchant_category_id merchant_id {DAY_COLUMN} month_lag",
    "merchant_category_id": f"merchant_id {DAY_COLUMN} month_lag",
    DAY_COLUMN: "merchant_id merchant_category_id subsector_id",
}

SPREAD_OF_VARIETY = _summarize_across_levels(
    [
        (dimension, f"{column}_nunique", f"count(DISTINCT {column})")
        for dimension, columns in _DISTINCT_COLUMNS_BY_DIMENSION.items()
        for column in columns.split()
    ]
)

SPREAD_OF_TOTALS = _summarize_across_levels(
    [
        (dimension, name, aggregate)
        for name, aggregate in [
            ("count", "count(*)"),
            ("purchase_amount_sum", "sum(purchase_amount)"),
        ]
        for dimension in [
            "month_lag",
            *_DISTINCT_COLUMNS_BY_DIMENSION["month_lag"].split(),
        ]
    ]
)
