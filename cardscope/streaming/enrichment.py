"""Streaming enrichment of new purchases with card and merchant attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from cardscope.operators.bounded import create_local_table
from cardscope.operators.hot_keys import HotKeys, lookup
from cardscope.plans.encoded_tables import merchant_bands
from cardscope.plans.purchases import get_activation_dates, restore_amount
from cardscope.runtime import files
from cardscope.runtime.concurrency import map_concurrently
from cardscope.runtime.scratch import materialize
from cardscope.sources.schemas import MERCHANT_CATEGORICAL_COLUMNS
from cardscope.sources.tables import read_cards, read_purchases, read_table
from cardscope.sources.workspace import Workspace
from cardscope.streaming.purchase_stream import Pace, run_stream, stream_purchases

_TABLE_NAME = "enriched_new_purchases"


def _build_card_lookup(cards: DataFrame, history: DataFrame) -> DataFrame:
    """Return each card's ``activation`` and ``reference_day`` (latest historical purchase, including declined ones)."""
    last_purchases = history.groupBy("card_id").agg(
        F.max("purchase_date").alias("reference_day")
    )
    return get_activation_dates(cards).join(last_purchases, "card_id", "full")


def _enrich_purchases(
    purchases: DataFrame, card_lookup: DataFrame, merchant_lookup: DataFrame
) -> DataFrame:
    with_merchants = lookup(
        purchases, merchant_lookup, HotKeys.find(purchases, ["merchant_id"]), ["txn_id"]
    )
    return lookup(
        with_merchants, card_lookup, HotKeys.find(purchases, ["card_id"]), ["txn_id"]
    ).select(
        "txn_id",
        "card_id",
        "merchant_id",
        restore_amount().alias("amount"),
        datediff(col("purchase_date").cast("date"), "activation").alias(
            "days_since_activation"
        ),
        "reference_day",
        *MERCHANT_CATEGORICAL_COLUMNS,
    )


def stream_enrich_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append new purchases enriched with card tenure, last historical purchase and categorical merchant attributes.

    The static lookup tables, with one row per card and per merchant, are materialized once at job start.
    Each batch writes its own output partition, which is overwritten if the batch is replayed.
    """
    workspace = Workspace(spark, output_dir)
    static_lookups = [
        _build_card_lookup(
            read_cards(spark, data_dir), read_purchases(spark, data_dir, "historical")
        ),
        merchant_bands(read_table(spark, data_dir, "merchants")),
    ]
    card_lookup, merchant_lookup = map_concurrently(spark, materialize, static_lookups)
    table_dir = workspace.path("tables", _TABLE_NAME)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _enrich_purchases(batch_df, card_lookup, merchant_lookup).write.parquet(
            files.join(table_dir, f"batch={batch_id}"), mode="overwrite"
        )

    purchases = stream_purchases(spark, data_dir, "new", pace)
    run_stream(purchases, workspace, _TABLE_NAME, pace, write_batch)
    if not files.exists(spark, table_dir):
        return _enrich_purchases(
            create_local_table(spark, [], purchases.schema.toDDL()),
            card_lookup,
            merchant_lookup,
        )
    return spark.read.parquet(table_dir).drop("batch")
