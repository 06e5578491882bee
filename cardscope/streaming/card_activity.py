"""Per-card totals, decayed spend and monthly activity, updated incrementally from the purchase stream.

Late-arriving purchases are always counted, so there is no watermark. Each batch is pre-aggregated
before the shuffle or merge, so a high-volume card contributes only one row. Rerun a job with the
same ``output_dir`` to process the files that have arrived since the last run.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    expr,
    lit,
    month,
    pmod,
    stddev,
    trunc,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from cardscope.functions.statistics import value_bitmask
from cardscope.plans.purchases import DECAY_RATES, apply_decay, restore_amount
from cardscope.runtime import files
from cardscope.sources.keyed_table import KeyedTable
from cardscope.sources.workspace import Workspace
from cardscope.streaming.purchase_stream import (
    Pace,
    upsert_stream,
    run_stream,
    stream_purchases,
)

_SPEND_DECAY_RATES = {
    f"spend_{round(rate * 100)}": rate
    for rate in sorted(DECAY_RATES.values(), reverse=True)
}

_MONTH_KEYS = ["card_id", "month_start"]
_MONTH_SCHEMA = """
    card_id string, month_start date, purchases bigint, amount_sum double, days bigint, merchant_count bigint
"""
_VISIT_KEYS = [*_MONTH_KEYS, "merchant_id"]
_VISIT_SCHEMA = "card_id string, month_start date, merchant_id string"


def stream_card_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each card's purchase counts, amount statistics, and first and last purchase timestamps."""
    purchases = stream_purchases(spark, data_dir, "historical", pace).withColumn(
        "amount", restore_amount()
    )
    totals = purchases.groupBy("card_id").agg(
        count("*").alias("purchases"),
        count_if(col("authorized_flag") == "Y").alias("authorized"),
        F.sum("amount").alias("amount_sum"),
        avg("amount").alias("amount_mean"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
        stddev("amount").alias("amount_std"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )
    return upsert_stream(
        totals, Workspace(spark, output_dir), "card_totals", ["card_id"], pace
    )


def _merge_decayed_spend(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Sum the stored and new spend of each card in ``arrived``, decayed to the card's latest day in either input."""
    daily_spend = arrived.groupBy("card_id", "last_day").agg(
        *(F.sum(name).alias(name) for name in _SPEND_DECAY_RATES)
    )
    spend = stored.join(
        arrived.select("card_id").distinct(), "card_id", "left_semi"
    ).unionByName(daily_spend)
    age_days = datediff(
        F.max("last_day").over(Window.partitionBy("card_id")), "last_day"
    )
    decayed_sums = [
        F.sum(apply_decay(col(name), rate, col("age"))).alias(name)
        for name, rate in _SPEND_DECAY_RATES.items()
    ]
    return (
        spend.withColumn("age", age_days)
        .groupBy("card_id")
        .agg(F.max("last_day").alias("last_day"), *decayed_sums)
    )


def _card_bucket(workspace: Workspace, table: str, buckets: int) -> Column:
    """Return the hash bucket expression for ``card_id``. The bucket count is fixed when the table is created."""
    if buckets < 1:
        raise ValueError(f"buckets must be at least 1, not {buckets}")
    path = workspace.path("tables", table, "buckets")
    if not files.exists(workspace.spark, path):
        files.publish_text(workspace.spark, path, str(buckets))
    return pmod(xxhash64("card_id"), lit(int(files.read_text(workspace.spark, path))))


def stream_decayed_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    buckets: int = 32,
) -> DataFrame:
    """Maintain each card's recency-weighted spend, even when purchases arrive out of order.

    A stored row is equivalent to one purchase on its ``last_day``, so no other state is needed. A new table is
    hash-partitioned by card into ``buckets`` buckets, and each batch reads only the buckets containing its cards. For
    small batches on a large table, set ``buckets`` to several times the number of cards per batch.
    """
    purchases = stream_purchases(spark, data_dir, "historical", pace).select(
        "card_id",
        col("purchase_date").cast("date").alias("last_day"),
        *(restore_amount().alias(name) for name in _SPEND_DECAY_RATES),
    )
    workspace = Workspace(spark, output_dir)
    bucket = _card_bucket(workspace, "decayed_spend", buckets)
    return upsert_stream(
        purchases,
        workspace,
        "decayed_spend",
        ["card_id"],
        pace,
        _merge_decayed_spend,
        bucket,
    )


def _aggregate_visits(purchases: DataFrame, seen_visits: DataFrame) -> DataFrame:
    """Aggregate purchases into monthly increments, with one row per visit (card, month and merchant).

    ``days`` is a day-of-month bitmask. ``merchant_count`` is 1 unless the merchant is null or the visit was already seen.
    """
    return (
        purchases.withColumn("day", dayofmonth(col("purchase_date").cast("date")))
        .groupBy(_VISIT_KEYS)
        .agg(
            count("*").alias("purchases"),
            F.sum(restore_amount()).alias("amount_sum"),
            value_bitmask("day").alias("days"),
        )
        .join(seen_visits.withColumn("seen", lit(True)), _VISIT_KEYS, "left")
        .withColumn(
            "merchant_count", expr("bigint(merchant_id IS NOT NULL AND seen IS NULL)")
        )
    )


def _merge_monthly_activity(stored: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``visits`` to the stored totals and return one row per affected card and month."""
    matched = stored.join(
        visits.select(_MONTH_KEYS).distinct(), _MONTH_KEYS, "left_semi"
    )
    return (
        matched.unionByName(visits.select(stored.columns))
        .groupBy(_MONTH_KEYS)
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("amount_sum").alias("amount_sum"),
            bit_or("days").alias("days"),
            F.sum("merchant_count").alias("merchant_count"),
        )
    )


def stream_monthly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain purchase counts, spend, and exact distinct day and merchant counts per card and calendar month.

    A late-arriving purchase updates the month in which it occurred. Merchants already counted are tracked
    in a separate table to keep row size bounded. Each batch reads only the month partitions it affects.
    """
    workspace = Workspace(spark, output_dir)

    def open_monthly_table(name: str, keys: list[str], schema_ddl: str) -> KeyedTable:
        table_dir = workspace.path("tables", name)
        schema = StructType.fromDDL(schema_ddl)
        return KeyedTable(
            spark,
            table_dir,
            keys,
            schema,
            partition=year("month_start") * 100 + month("month_start"),
        )

    activity_table = open_monthly_table("monthly_activity", _MONTH_KEYS, _MONTH_SCHEMA)
    visits_table = open_monthly_table("monthly_visits", _VISIT_KEYS, _VISIT_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_month = batch_df.withColumn(
            "month_start", trunc(col("purchase_date").cast("date"), "month")
        )
        visits = workspace.write(
            "monthly_batch",
            _aggregate_visits(with_month, visits_table.read(near=with_month)),
        )
        # Commit the activity table first, so a retried batch never treats its own visits as already counted.
        activity_table.upsert(
            f"batch {batch_id}",
            _merge_monthly_activity(activity_table.read(near=visits), visits),
        )
        visits_table.upsert(
            f"batch {batch_id}",
            visits.where(col("merchant_count") == 1).select(_VISIT_KEYS),
        )

    run_stream(
        stream_purchases(spark, data_dir, "historical", pace),
        workspace,
        "monthly_activity",
        pace,
        upsert_batch,
    )
    active_days = bit_count("days").cast("bigint").alias("active_days")
    return activity_table.read().select(
        *_MONTH_KEYS, "purchases", "amount_sum", active_days, "merchant_count"
    )
