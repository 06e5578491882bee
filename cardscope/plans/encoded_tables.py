"""Ordinal-encoded cards, merchants and purchases: the input stages for the combinatorial features.

Unlike ``purchases.clean_purchases``, these keep raw amounts and installments and mark missing values with -1.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, hour, lit

from cardscope.functions.arithmetic import floor_divide
from cardscope.functions.dates import is_weekend, year_month_key
from cardscope.operators.cleaning import cap_infinity, impute_mean
from cardscope.operators.encoding import fit_dictionaries, ordinal_encode
from cardscope.operators.groups import Groups
from cardscope.operators.hot_keys import HotKeys, lookup
from cardscope.operators.keyed import KeyedRows
from cardscope.operators.relational import keep_first_per_key, union_with_label
from cardscope.plans.purchases import ROWS_PER_PURCHASE
from cardscope.runtime.concurrency import run_concurrently
from cardscope.sources.schemas import (
    MERCHANT_CATEGORICAL_COLUMNS,
    MERCHANT_NUMERIC_COLUMNS,
    SPLIT_TABLES,
)
from cardscope.sources.tables import read_cards, read_purchases, read_table
from cardscope.sources.workspace import Workspace

MISSING_CODE = -1
_LOCATION_AND_CATEGORY_COLUMNS = (
    "city_id",
    "state_id",
    "subsector_id",
    "merchant_category_id",
)
_HOURS_PER_SECTION = 6

# Sort key for the combined purchase logs: the new log first, each in source file order. See `with_log_number`.
FILE_ORDER = ("log_number", "txn_id")


def with_log_number(purchases: DataFrame) -> DataFrame:
    """Add ``log_number``, the leading sort column of ``FILE_ORDER``."""
    return purchases.withColumn("log_number", (col("source") != "new").cast("int"))


def deduplicate_merchants(merchants: DataFrame) -> DataFrame:
    """Deduplicate on ``merchant_id``, keeping the first record in file order."""
    return keep_first_per_key(merchants, ["merchant_id"], "row_order").drop("row_order")


def merchant_bands(merchants: DataFrame) -> DataFrame:
    """Return the categorical columns (size bands) from each merchant's first record."""
    return deduplicate_merchants(
        merchants.select("row_order", "merchant_id", *MERCHANT_CATEGORICAL_COLUMNS)
    )


def stage_encoded_cards(workspace: Workspace, data_dir: str) -> DataFrame:
    """Load the train and test cards with encoded months from the workspace, building them if missing."""

    def build() -> None:
        cards = read_cards(workspace.spark, data_dir)
        (month_encoder,) = fit_dictionaries(cards, ["first_active_month"])
        encoded = month_encoder.encode(cards, ["card_id"]).fillna(
            {"first_active_month": month_encoder.size}
        )
        workspace.write(
            "encoded_cards_train", encoded.where(col("split") == "train").drop("split")
        )
        workspace.write(
            "encoded_cards_test",
            encoded.where(col("split") == "test").drop("split", "target"),
        )

    workspace.run_once("encoded_cards", build)
    staged = union_with_label(
        "split",
        {split: workspace.read(f"encoded_cards_{split}") for split in SPLIT_TABLES},
    )
    return staged.select("card_id", *staged.drop("card_id").columns)


def encode_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train and test cards with the activation month ordinal-encoded across both splits, nulls last."""
    return stage_encoded_cards(Workspace(spark, output_dir), data_dir)


def clean_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per merchant, with categories encoded, infinities capped and missing values mean-imputed.

    The encodings, cap and means are fitted on all records, before deduplication.
    """
    merchants = read_table(spark, data_dir, "merchants").select(
        "row_order",
        "merchant_id",
        "merchant_group_id",
        *MERCHANT_CATEGORICAL_COLUMNS,
        *MERCHANT_NUMERIC_COLUMNS,
    )
    merchants = ordinal_encode(
        merchants, MERCHANT_CATEGORICAL_COLUMNS, ["row_order"]
    ).fillna({"merchant_group_id": MISSING_CODE})
    merchants = cap_infinity(
        merchants,
        [name for name in MERCHANT_NUMERIC_COLUMNS if name.startswith("avg_purchases")],
    )
    return deduplicate_merchants(impute_mean(merchants, MERCHANT_NUMERIC_COLUMNS))


def encode_purchases(purchases: DataFrame) -> DataFrame:
    """Fill nulls in raw purchases, encode the categories, and derive the month, hour bucket and weekend flag."""

    def fill_missing(column: str, data_type: str) -> Column:
        return coalesce(
            col(column).cast(data_type), lit(MISSING_CODE).cast(data_type)
        ).alias(column)

    timestamp = col("purchase_date")
    prepared = purchases.select(
        "source",
        "txn_id",
        "card_id",
        *(
            fill_missing(column, "string")
            for column in ("merchant_id", "authorized_flag", "category_1")
        ),
        fill_missing("category_2", "int"),
        fill_missing("category_3", "string"),
        *(fill_missing(column, "int") for column in _LOCATION_AND_CATEGORY_COLUMNS),
        "installments",
        "month_lag",
        "purchase_amount",
        year_month_key(timestamp).alias("purchase_month"),
        floor_divide(hour(timestamp), _HOURS_PER_SECTION).alias(
            "purchase_hour_section"
        ),
        is_weekend(timestamp).alias("purchase_day"),
    )
    return ordinal_encode(
        prepared,
        ["authorized_flag", "category_1", "category_3", "purchase_month"],
        ["txn_id"],
    )


def read_encoded_by_card(spark: SparkSession, data_dir: str) -> KeyedRows:
    """Read and encode both purchase logs, keyed by ``card_id``."""
    purchases = read_purchases(spark, data_dir)
    encoded, hot_cards = run_concurrently(
        spark,
        lambda: encode_purchases(purchases),
        lambda: HotKeys.find(purchases, ["card_id"]),
    )
    return KeyedRows.divided(encoded, hot_cards, ROWS_PER_PURCHASE)


def encode_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both logs as one encoded table, with the timestamp reduced to month, six-hour bucket and weekend flag.

    ``purchase_day`` is the weekend flag.
    """
    return Workspace(spark, output_dir).write(
        "encoded_purchases", encode_purchases(read_purchases(spark, data_dir))
    )


def enrich_purchases(encoded: KeyedRows, merchants: DataFrame) -> DataFrame:
    """Add the encoded merchant size bands, and the month and weekend flag differences from the card's previous row."""
    bands, hot_merchants = run_concurrently(
        merchants.sparkSession,
        lambda: merchant_bands(
            ordinal_encode(merchants, MERCHANT_CATEGORICAL_COLUMNS, ["row_order"])
        ),
        lambda: HotKeys.find(encoded.rows, ["merchant_id"]),
    )
    diff_columns = ("purchase_month", "purchase_day")

    def add_lag_columns(purchases: Groups) -> DataFrame:
        lag_columns = {f"previous_{column}": col(column) for column in diff_columns}
        return (
            purchases.with_rows(with_log_number(purchases.rows))
            .with_previous(FILE_ORDER, **lag_columns)
            .rows
        )

    joined = lookup(
        encoded.with_hot_rows_stored().per_part(add_lag_columns),
        bands,
        hot_merchants,
        ["txn_id"],
    )
    diff_exprs = [
        f"{column} - previous_{column} AS {column}_diff" for column in diff_columns
    ]
    return joined.selectExpr(
        *encoded.rows.columns, *MERCHANT_CATEGORICAL_COLUMNS, *diff_exprs
    )


def stage_enriched_purchases(workspace: Workspace, data_dir: str) -> DataFrame:
    """Load the encoded and enriched purchases from the workspace, building them if missing."""
    spark = workspace.spark
    return workspace.stage(
        "enriched_purchases",
        lambda: enrich_purchases(
            read_encoded_by_card(spark, data_dir),
            read_table(spark, data_dir, "merchants"),
        ),
    )


def enrich_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the encoded purchases with merchant size bands and differences from the card's previous row.

    Returns the keys and the added columns; the stored table also contains the other encoded columns.
    """
    return stage_enriched_purchases(Workspace(spark, output_dir), data_dir).select(
        "source",
        "txn_id",
        "card_id",
        "merchant_id",
        *MERCHANT_CATEGORICAL_COLUMNS,
        "purchase_month",
        "purchase_day",
        "purchase_month_diff",
        "purchase_day_diff",
    )
