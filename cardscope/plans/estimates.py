"""Approximate distinct counts and quantiles, computed with sketches in one pass and fixed memory per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from cardscope.operators.profiling import distinct_sketch
from cardscope.operators.relational import (
    alias_columns,
    explode_records,
    union_with_label,
)
from cardscope.plans.purchases import DAY_COLUMN, restore_amount
from cardscope.sources.schemas import PURCHASE_TABLES, PURCHASE_SCHEMA
from cardscope.sources.tables import read_purchases, read_table

_DISTINCT_COUNT_COLUMNS = {
    "merchant_count": "merchant_id",
    "category_count": "merchant_category_id",
    "city_count": "city_id",
    "day_count": DAY_COLUMN,
}
_QUANTILES = {"q025": 0.025, "q250": 0.25, "q500": 0.5, "q750": 0.75, "q975": 0.975}


def approx_cardinality(
    spark: SparkSession, data_dir: str, precision_bits: int = 14
) -> DataFrame:
    """Estimate the cardinality of every purchase column, per log and combined, with about 1% error."""

    def build_sketches(table: str) -> DataFrame:
        column_sketches = (
            {
                "column_name": name,
                "non_null": count(name),
                "sketch": distinct_sketch(name, precision_bits),
            }
            for name in PURCHASE_SCHEMA.names
        )
        return read_table(spark, data_dir, table).select(
            explode_records(column_sketches)
        )

    sketches = union_with_label(
        "log",
        {source: build_sketches(table) for source, table in PURCHASE_TABLES.items()},
    )
    return (
        sketches.withColumn("source", explode(array("log", lit("both"))))
        .groupBy("source", "column_name")
        .agg(
            F.sum("non_null").alias("non_null"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def approx_card_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate five quantiles of each card's historical amounts, each within ``rank_error`` of its true rank."""
    estimates = percentile_approx(
        restore_amount(), list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        read_purchases(spark, data_dir, "historical")
        .groupBy("card_id")
        .agg(count("*").alias("purchases"), estimates.alias("estimates"))
        .selectExpr(
            "card_id",
            "purchases",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_card_diversity(
    spark: SparkSession, data_dir: str, precision_bits: int = 13
) -> DataFrame:
    """Estimate distinct merchants, categories, cities and days per card across both logs; nearly exact at low cardinality."""
    counts = {
        name: hll_sketch_estimate(distinct_sketch(column, precision_bits))
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    purchases = read_purchases(spark, data_dir).withColumn(
        DAY_COLUMN, col("purchase_date").cast("date")
    )
    return purchases.groupBy("card_id").agg(
        count("*").alias("purchases"), *alias_columns(counts)
    )
