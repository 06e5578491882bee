"""General preprocessing: scaling, binning, one-hot encoding, and handling of missing values and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from cardscope.functions.arithmetic import clip
from cardscope.operators.cleaning import drop_missing
from cardscope.operators.encoding import bin_columns, one_hot_encode
from cardscope.operators.profiling import numeric_values, scale
from cardscope.operators.quantiles import (
    summarize_distribution,
    floor_index_quantile,
    interpolated_quantile,
)
from cardscope.plans.purchases import UNKNOWN_INSTALLMENTS, restore_amount
from cardscope.sources.schemas import (
    CARD_COLUMNS,
    PURCHASE_TABLES,
    MERCHANT_NUMERIC_COLUMNS,
)
from cardscope.sources.tables import read_cards, read_purchases, read_table

# Sentinel values that mark missing data in the purchase logs.
MISSING_SENTINELS = {
    "installments": UNKNOWN_INSTALLMENTS,
    **dict.fromkeys(
        ["city_id", "state_id", "merchant_category_id", "subsector_id"], (-1,)
    ),
}


def _read_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_purchases(spark, data_dir).select(
        "source", "txn_id", restore_amount().alias("amount")
    )


def scale_merchant_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant record's numeric values, min-max normalised and standardised per column."""
    measures = numeric_values(
        read_table(spark, data_dir, "merchants"),
        MERCHANT_NUMERIC_COLUMNS,
        keep=["row_order"],
    )
    return scale(measures).drop("value")


def bin_purchase_amounts(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Assign the amounts in both logs to equal-frequency bins, with exact edges fitted on historical purchases only."""
    amounts = _read_amounts(spark, data_dir)
    edges = {
        f"edge_{index}": floor_index_quantile(index, bins) for index in range(1, bins)
    }
    fitted_edges = summarize_distribution(
        amounts.where(col("source") == "historical"), ["source"], "amount", edges
    )
    return amounts.withColumns(
        bin_columns(col("amount"), fitted_edges.select(*edges).first() or [])
    )


def one_hot_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's non-zero one-hot indicators, using the same encoding for train and test."""
    return one_hot_encode(
        read_cards(spark, data_dir), CARD_COLUMNS, ["card_id", "split"]
    )


def drop_incomplete_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical purchases with no null or missing-value sentinel in any column."""
    return drop_missing(
        read_table(spark, data_dir, PURCHASE_TABLES["historical"]), MISSING_SENTINELS
    )


def iqr_outliers(spark: SparkSession, data_dir: str, whisker: float = 1.5) -> DataFrame:
    """Flag and clip amounts more than ``whisker`` interquartile ranges below their log's Q1 or above its Q3."""
    amounts = _read_amounts(spark, data_dir)
    quartiles = summarize_distribution(
        amounts,
        ["source"],
        "amount",
        {"q1": interpolated_quantile(1, 4), "q3": interpolated_quantile(3, 4)},
    )
    whisker_length = whisker * (col("q3") - col("q1"))
    capped = clip(col("amount"), col("q1") - whisker_length, col("q3") + whisker_length)
    # Safe to broadcast: the quartiles table has one row per log.
    return amounts.join(broadcast(quartiles), "source").select(
        *amounts.columns,
        (capped != col("amount")).alias("is_outlier"),
        capped.alias("capped_amount"),
    )
