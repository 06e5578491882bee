"""Incremental per-card totals that merge purchase batches without reprocessing earlier ones."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, var_pop, when, xxhash64
from pyspark.sql.types import StructType

from cardscope.plans.purchases import restore_amount
from cardscope.sources.keyed_table import KeyedTable
from cardscope.sources.schemas import PURCHASE_TABLES, TABLE_SCHEMAS
from cardscope.sources.tables import read_table, table_path
from cardscope.sources.workspace import Workspace

# `amount_scatter` is the sum of squared deviations from the mean (M2), which merges without loss of precision.
_TOTALS_SCHEMA = """
    card_id string, purchases bigint, amount_sum double, amount_scatter double,
    first_purchase timestamp_ntz, last_purchase timestamp_ntz, delivery string, was_known boolean
"""
_EMPTY_FINGERPRINT = "empty"


def _fingerprint(purchases: DataFrame) -> str:
    """Return a fingerprint of the row count and summed row hashes, independent of row order and file layout."""
    count, checksum = purchases.agg(
        F.count("*"), F.sum(xxhash64(*purchases.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{count}:{checksum}" if count else _EMPTY_FINGERPRINT


class CardTotals:
    """Stored per-card totals. Batches are identified by name and content fingerprint, so merges are idempotent."""

    def __init__(self, workspace: Workspace):
        table_dir = workspace.path("tables", "delivered_card_totals")
        self._table = KeyedTable(
            workspace.spark, table_dir, ["card_id"], StructType.fromDDL(_TOTALS_SCHEMA)
        )

    def merge(self, delivery: str, purchases: DataFrame) -> None:
        """Atomically upsert totals for the cards in one batch. A failed merge leaves the totals unchanged.

        Skip a batch that was already merged, even under another name. Raise if a name is reused with different content.
        """
        fingerprint = _fingerprint(purchases)
        merged_fingerprints = dict(
            json.loads(commit.label) for commit in self._table.commits()
        )
        if merged_fingerprints.get(delivery, fingerprint) != fingerprint:
            raise ValueError(
                f"delivery {delivery!r} was merged with other purchases; deliver only the added ones"
            )
        if delivery in merged_fingerprints or fingerprint in set(
            merged_fingerprints.values()
        ) - {_EMPTY_FINGERPRINT}:
            return
        commit_label = json.dumps([delivery, fingerprint])
        batch_totals = purchases.groupBy("card_id").agg(
            F.count("*").alias("purchases"),
            F.sum(restore_amount()).alias("amount_sum"),
            (var_pop(restore_amount()) * F.count("*")).alias("amount_scatter"),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
        )
        mean_delta = "(new.amount_sum / new.purchases - old.amount_sum / old.purchases)"
        m2_correction = f"pow({mean_delta}, 2) * new.purchases * old.purchases / (new.purchases + old.purchases)"
        joined = batch_totals.alias("new").join(
            self._table.read().alias("old"), "card_id", "left"
        )
        merged = joined.select(
            "card_id",
            expr("new.purchases + zeroifnull(old.purchases) AS purchases"),
            expr("new.amount_sum + zeroifnull(old.amount_sum) AS amount_sum"),
            expr(
                f"new.amount_scatter + zeroifnull(old.amount_scatter + {m2_correction}) AS amount_scatter"
            ),
            expr("least(new.first_purchase, old.first_purchase) AS first_purchase"),
            expr("greatest(new.last_purchase, old.last_purchase) AS last_purchase"),
            lit(commit_label).alias("delivery"),
            expr("old.purchases IS NOT NULL AS was_known"),
        )
        self._table.upsert(commit_label, merged)

    def has(self, delivery: str) -> bool:
        return any(
            json.loads(commit.label)[0] == delivery for commit in self._table.commits()
        )

    def read(self) -> DataFrame:
        """Return one row per card, with ``status`` marking it inserted, updated or unchanged by the latest batch."""
        commits = self._table.commits()
        is_in_latest_batch = col("delivery") == (commits[-1].label if commits else None)
        return self._table.read().select(
            "card_id",
            "purchases",
            "amount_sum",
            expr("amount_sum / purchases AS amount_mean"),
            expr("sqrt(try_divide(amount_scatter, purchases - 1)) AS amount_std"),
            "first_purchase",
            "last_purchase",
            when(~is_in_latest_batch, "unchanged")
            .when(col("was_known"), "updated")
            .otherwise("inserted")
            .alias("status"),
        )


def refresh_card_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Backfill per-card totals from historical purchases once, then merge one incremental batch.

    ``delivery`` is the path of a Parquet file or directory containing only that batch, and defaults to the new
    purchases table. It is submitted twice to simulate a scheduler retry, but applied only once. A path whose
    content has changed since it was merged, such as a directory with appended files, is rejected.
    """
    totals = CardTotals(Workspace(spark, output_dir))
    if not totals.has("historical"):
        totals.merge(
            "historical", read_table(spark, data_dir, PURCHASE_TABLES["historical"])
        )
    path = str(delivery or table_path(data_dir, PURCHASE_TABLES["new"]))
    for _ in range(2):
        totals.merge(
            path, spark.read.schema(TABLE_SCHEMAS[PURCHASE_TABLES["new"]]).parquet(path)
        )
    return totals.read()
