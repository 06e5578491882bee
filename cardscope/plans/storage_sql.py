"""DuckDB SQL queries that reproduce the results of the storage jobs."""

from pyspark.sql.types import NumericType

from cardscope.plans.purchases_sql import union
from cardscope.sources.schemas import PURCHASE_TABLES, TABLE_SCHEMAS

ALL_MERCHANT_LISTINGS = "SELECT * FROM merchants"

NARROW_TYPES = union(
    """
    SELECT '{0}' AS table_name, '{1}' AS column_name, CAST(lo AS DOUBLE) AS minimum, CAST(hi AS DOUBLE) AS maximum,
        CASE WHEN '{2}' = 'double' THEN if(greatest(abs(lo), abs(hi)) < 3.4028234663852886e38, 'float', 'double')
            WHEN lo > -128 AND hi < 127 THEN 'tinyint'
            WHEN lo > -32768 AND hi < 32767 THEN 'smallint'
            WHEN lo > -2147483648 AND hi < 2147483647 THEN 'int'
            WHEN lo IS NOT NULL THEN 'bigint' ELSE '{2}' END AS narrow_type
    FROM (SELECT min({1}) AS lo, max({1}) AS hi FROM {0})""",
    [
        (table, field.name, field.dataType.simpleString())
        for table in (*PURCHASE_TABLES.values(), "merchants")
        for field in TABLE_SCHEMAS[table]
        if isinstance(field.dataType, NumericType)
    ],
)

PURCHASE_POSITIONS = """
SELECT txn_id, card_id, purchase_date,
    row_number() OVER (ORDER BY card_id, purchase_date, txn_id) AS log_position,
    row_number() OVER (PARTITION BY card_id ORDER BY purchase_date, txn_id) AS card_position
FROM historical_transactions
"""
