"""Data profiling: column statistics, value frequencies, the loyalty score distribution, and train/test drift."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from cardscope.functions.text import concat_categories
from cardscope.learning.tasks import OUTLIER_THRESHOLD
from cardscope.operators import profiling
from cardscope.operators.bounded import create_local_table
from cardscope.operators.relational import union_with_label
from cardscope.sources.schemas import (
    CARD_COLUMNS,
    PURCHASE_TABLES,
    MERCHANT_NUMERIC_COLUMNS,
    PURCHASE_SCHEMA,
    SOURCE_TABLES,
    SPLIT_TABLES,
)
from cardscope.sources.tables import read_with_inferred_schema, read_table

PREVIEWED_TABLES = (*SOURCE_TABLES, "score_template")

_PURCHASE_MEASURES = ("installments", "month_lag", "purchase_amount")
PURCHASE_CATEGORIES = tuple(
    name
    for name in PURCHASE_SCHEMA.names
    if name not in (*_PURCHASE_MEASURES, "purchase_date")
)
MEASURES = {
    "train_cards": ("target",),
    "merchants": MERCHANT_NUMERIC_COLUMNS,
    **dict.fromkeys(PURCHASE_TABLES.values(), _PURCHASE_MEASURES),
}


def preview_tables(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview the first rows of every source table and the submission template, with one output row per cell.

    Each table is sorted by its first column: the row position in the source file, or otherwise ``card_id``.
    """
    tables = {name: read_table(spark, data_dir, name) for name in PREVIEWED_TABLES}
    previews = {
        name: profiling.first_cells(df, df.columns[0], rows)
        for name, df in tables.items()
    }
    return union_with_label("table_name", previews)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and the row, null and exact distinct counts for every column of the five source tables."""
    profiles = {
        table: profiling.profile_columns(
            read_with_inferred_schema(spark, data_dir, table)
        )
        for table in SOURCE_TABLES
    }
    return union_with_label("table_name", profiles)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments, exact quartiles and the count of infinite values for the target and all raw measures."""
    keys = ["table_name", "column_name"]
    values = {
        name: profiling.numeric_values(
            read_table(spark, data_dir, name), MEASURES[name]
        )
        for name in MEASURES
    }
    summaries = profiling.describe(union_with_label("table_name", values), keys)
    table_column_pairs = [
        (table, column) for table, columns in MEASURES.items() for column in columns
    ]
    all_columns_df = create_local_table(
        spark, table_column_pairs, "table_name string, column_name string"
    )
    return all_columns_df.join(broadcast(summaries), keys, "left").fillna(
        0, ["finite_count", "infinite_count"]
    )


def purchase_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each raw categorical value per log; nulls count only towards the denominator."""
    levels = [
        {"column_name": name, "level": col(name).cast("string")}
        for name in PURCHASE_CATEGORIES
    ]
    purchases_by_source = {
        source: read_table(spark, data_dir, table)
        for source, table in PURCHASE_TABLES.items()
    }
    counts = {
        source: profiling.frequencies(
            df.withColumn("category_2", col("category_2").cast("bigint")), levels
        )
        for source, df in purchases_by_source.items()
    }
    return union_with_label("source", counts).withColumnRenamed("count", "purchases")


def target_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram of the loyalty score, which shows the spike of outliers."""
    histogram = profiling.histogram(
        read_table(spark, data_dir, "train_cards"), "target", bins
    )
    return histogram.withColumnRenamed("count", "cards")


def target_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate of the loyalty score."""
    return profiling.kernel_density(
        read_table(spark, data_dir, "train_cards"), "target", points
    )


def sigma_outliers(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0
) -> DataFrame:
    """Apply the three-sigma rule to the loyalty score and compare it with the fixed outlier threshold."""
    bounds = profiling.sigma_bounds(
        read_table(spark, data_dir, "train_cards"), "target", sigmas, OUTLIER_THRESHOLD
    )
    return bounds.withColumnRenamed("count", "cards")


def _read_splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        split: read_table(spark, data_dir, table)
        for split, table in SPLIT_TABLES.items()
    }


def univariate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of each card column between train and test."""
    levels = [
        {"column_name": name, "level": col(name).cast("string")}
        for name in CARD_COLUMNS
    ]
    return profiling.compare_frequencies(_read_splits(spark, data_dir), levels)


def joint_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the joint distribution of each pair of card columns between train and test."""
    levels = [
        {"column_a": a, "column_b": b, "level": concat_categories(a, b)}
        for a, b in combinations(CARD_COLUMNS, 2)
    ]
    return profiling.compare_frequencies(_read_splits(spark, data_dir), levels)
