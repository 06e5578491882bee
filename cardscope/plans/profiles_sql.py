"""DuckDB SQL queries for table profiling."""

from itertools import combinations

from cardscope.plans.purchases_sql import CARDS, PURCHASES, union
from cardscope.sources.schemas import (
    CARD_COLUMNS,
    PURCHASE_TABLES,
    MERCHANT_NUMERIC_COLUMNS,
    SOURCE_TABLES,
    TABLE_SCHEMAS,
)

_CELL_TYPES = {
    "string": "TEXT",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "timestamp_ntz": "TIMESTAMP",
}
_CELL_COLUMNS = {
    "TEXT": "text_value",
    "BIGINT": "integer_value",
    "DOUBLE": "double_value",
    "TIMESTAMP": "time_value",
}


def _preview_column_sql(table: str, column: str, data_type: str) -> str:
    value_exprs = ", ".join(
        f"CAST({column if sql_type == _CELL_TYPES[data_type] else 'NULL'} AS {sql_type}) AS {name}"
        for sql_type, name in _CELL_COLUMNS.items()
    )
    return f"""
    SELECT '{table}' AS table_name, CAST(row_number() OVER (ORDER BY {TABLE_SCHEMAS[table].names[0]}) - 1 AS INT) AS row_no,
        '{column}' AS column_name, {value_exprs}
    FROM {table} QUALIFY row_no < 5
    """


FIRST_ROWS = " UNION ALL ".join(
    _preview_column_sql(table, field.name, field.dataType.simpleString())
    for table in (*SOURCE_TABLES, "score_template")
    for field in TABLE_SCHEMAS[table]
)

COLUMN_PROFILE = union(
    """
    SELECT '{0}' AS table_name, '{1}' AS column_name,
        CASE typeof(min({1})) WHEN 'VARCHAR' THEN 'text' WHEN 'DOUBLE' THEN 'float'
            WHEN 'TIMESTAMP' THEN 'timestamp' ELSE 'integer' END AS kind,
        count(*) AS row_count, count(*) - count({1}) AS null_count, count(DISTINCT {1}) AS distinct_count
    FROM {0}""",
    [
        (table, column)
        for table in SOURCE_TABLES
        for column in TABLE_SCHEMAS[table].names
    ],
)

NUMERIC_SUMMARY = union(
    """
    SELECT '{0}' AS table_name, '{1}' AS column_name, count(x) AS finite_count, count(raw) - count(x) AS infinite_count,
        avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS p25,
        quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum
    FROM (SELECT CAST({1} AS DOUBLE) AS raw, if(isfinite(raw), raw, NULL) AS x FROM {0})""",
    [
        ("train_cards", "target"),
        *(("merchants", column) for column in MERCHANT_NUMERIC_COLUMNS),
        *(
            (table, column)
            for table in PURCHASE_TABLES.values()
            for column in ("installments", "month_lag", "purchase_amount")
        ),
    ],
)

VALUE_FREQUENCIES = f"""
SELECT source, column_name, level, count(*) AS purchases, count(*) / max(total) AS share
FROM (
    SELECT count(*) OVER (PARTITION BY source) AS total, CAST(CAST(category_2 AS BIGINT) AS VARCHAR) AS category_2,
        CAST(COLUMNS(* EXCLUDE (txn_id, installments, month_lag, purchase_amount, purchase_date, category_2))
            AS VARCHAR)
    FROM {PURCHASES}
) UNPIVOT (level FOR column_name IN (COLUMNS(* EXCLUDE (source, total))))
GROUP BY source, column_name, level
"""

TARGET_HISTOGRAM = """
WITH extent AS (SELECT count(*) AS n, min(target) AS lo, (max(target) - min(target)) / 50 AS width FROM train_cards),
counts AS (
    SELECT if(width = 0, 49, least(floor((target - lo) / nullif(width, 0)), 49)) AS bin, count(*) AS cards
    FROM (SELECT target, (SELECT lo FROM extent) AS lo, (SELECT width FROM extent) AS width FROM train_cards)
    GROUP BY bin
)
SELECT CAST(bin AS INTEGER) AS bin, lo + bin * width AS lower_edge, lo + (bin + 1) * width AS upper_edge,
    coalesce(cards, 0) AS cards, coalesce(cards, 0) / nullif(n, 0) AS share
FROM (SELECT *, unnest(range(50)) AS bin FROM extent) LEFT JOIN counts USING (bin)
"""

TARGET_DENSITY = """
WITH targets AS (
    SELECT target, min(target) OVER () AS lo, max(target) OVER () AS hi,
        if(lo < hi, stddev_samp(target) OVER () * pow(count(*) OVER (), -0.2), NULL) AS h
    FROM train_cards
)
SELECT CAST(point AS INTEGER) AS grid_point, x,
    avg(exp(-pow((x - target) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM (SELECT *, lo + point * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200)) AS point FROM targets))
GROUP BY point, x
"""

SIGMA_OUTLIERS = """
SELECT count(*) AS cards, max(m) AS mean, max(s) AS std, max(m - 3 * s) AS lower_bound, max(m + 3 * s) AS upper_bound,
    count(*) FILTER (target < m - 3 * s) AS under_lower, count(*) FILTER (target > m + 3 * s) AS over_upper,
    count(*) FILTER (target < -30) AS under_threshold
FROM (SELECT target, avg(target) OVER () AS m, stddev_samp(target) OVER () AS s FROM train_cards)
"""

_DRIFT_METRICS = """
    count(*) FILTER (split = 'train') AS train_count, count(*) FILTER (split = 'test') AS test_count,
    count(*) FILTER (split = 'train') / (SELECT greatest(count(*), 1) FROM train_cards) AS train_share,
    count(*) FILTER (split = 'test') / (SELECT greatest(count(*), 1) FROM test_cards) AS test_share"""

UNIVARIATE_DRIFT = union(
    f"""
    SELECT '{{0}}' AS column_name, CAST({{0}} AS VARCHAR) AS level, {_DRIFT_METRICS}
    FROM {CARDS} WHERE {{0}} IS NOT NULL GROUP BY level""",
    CARD_COLUMNS,
)

JOINT_DRIFT = union(
    f"""
    SELECT '{{0}}' AS column_a, '{{1}}' AS column_b,
        coalesce(CAST({{0}} AS VARCHAR), 'nan') || '&' || coalesce(CAST({{1}} AS VARCHAR), 'nan') AS level, {_DRIFT_METRICS}
    FROM {CARDS} GROUP BY level""",
    combinations(CARD_COLUMNS, 2),
)
