"""Combinatorial feature tables: sums per category level and statistics per time segment."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode, zeroifnull

from cardscope.functions.arithmetic import constant_array
from cardscope.functions.statistics import build_aggregate
from cardscope.operators.aggregates import summarize, compute_value_ranges
from cardscope.operators.groups import Groups
from cardscope.operators.keyed import KeyedRows
from cardscope.operators.long_features import LongFeatures
from cardscope.operators.matrix import ZERO_TOLERANCE, FeatureBlock, FeatureMatrix
from cardscope.operators.relational import explode_subsets
from cardscope.plans.encoded_tables import (
    read_encoded_by_card,
    stage_encoded_cards,
    stage_enriched_purchases,
)
from cardscope.plans.purchases import key_by_card
from cardscope.runtime.concurrency import run_concurrently
from cardscope.sources.feature_tables import (
    unpivot_with_labels,
    read_feature_tables,
    write_feature_tables,
)
from cardscope.sources.schemas import (
    CARD_COLUMNS,
    MERCHANT_CATEGORICAL_COLUMNS,
    SOURCE_TABLES,
)
from cardscope.sources.tables import read_cards
from cardscope.sources.workspace import Workspace

_PACKED = "combinatorial_features"
_WIDE = "combinatorial"

# Segments split the union of both purchase tables at the card's last historical month, which counts as new.
SEGMENTS = {"new": "month_lag >= 0", "hist": "month_lag < 0", "all": "true"}
_SEGMENT_NAME_TEMPLATES = {"hist": "{}_hist", "new": "{}_new", "all": "{}"}

# Every measure is summed at every level of every category.
CROSS_MEASURES = ("purchase_amount", "installments")
_CROSS_LEVEL_KEYS = ("category", "level")
CROSS_CATEGORIES = (
    "authorized_flag",
    "category_1",
    "category_2",
    "category_3",
    "city_id",
    "state_id",
    "subsector_id",
    "merchant_category_id",
    "month_lag",
    "purchase_month",
    "purchase_hour_section",
    "purchase_day",
)

# Per segment, numeric columns get all seven statistics and ID columns only a distinct count.
ID_COLUMNS = (
    "merchant_id",
    "merchant_category_id",
    "state_id",
    "subsector_id",
    "city_id",
)
SEGMENT_NUMERIC_COLUMNS = (
    "authorized_flag",
    "category_1",
    "category_2",
    "category_3",
    "installments",
    "month_lag",
    "purchase_amount",
    "purchase_month",
    "purchase_hour_section",
    "purchase_day",
    "purchase_month_diff",
    "purchase_day_diff",
    *MERCHANT_CATEGORICAL_COLUMNS,
)
SEGMENT_STATISTICS = {
    **dict.fromkeys(
        SEGMENT_NUMERIC_COLUMNS, ("nunique", "mean", "min", "max", "var", "skew", "sum")
    ),
    **dict.fromkeys(ID_COLUMNS, ("nunique",)),
    "card_id": ("size", "count"),
}


def segment_conditions() -> dict[str, Column]:
    """Return the filter condition for each of the ``SEGMENTS``."""
    return {name: expr(condition) for name, condition in SEGMENTS.items()}


def open_workspace(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Workspace:
    """Open a resumable workspace in which the combinatorial feature jobs reuse each other's staged tables."""
    return Workspace.resumable(spark, output_dir, data_dir, SOURCE_TABLES)


def compute_cross_sums(encoded_purchases: KeyedRows, cards_df: DataFrame) -> DataFrame:
    """Sum the ``CROSS_MEASURES`` per category and level for each card in ``cards_df``, keeping the card's ``split``."""

    def sum_per_card(purchases: Groups) -> DataFrame:
        joined_df = purchases.join(cards_df.select("card_id", "split")).rows
        return (
            joined_df.select(
                "*", posexplode(array(*CROSS_CATEGORIES)).alias("index", "level")
            )
            .groupBy("card_id", "split", "index", "level")
            .agg(*(build_aggregate("sum", name).alias(name) for name in CROSS_MEASURES))
        )

    category = constant_array(CROSS_CATEGORIES, "string")[col("index")]
    return encoded_purchases.per_part(sum_per_card).select(
        "card_id", category.alias("category"), "level", *CROSS_MEASURES, "split"
    )


def cross_sums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum raw amounts and installments for each train and test card at every level of twelve purchase categories.

    The sums are written to ``cross_sums/split=train`` and ``cross_sums/split=test``.
    """
    sums_df = compute_cross_sums(
        read_encoded_by_card(spark, data_dir), read_cards(spark, data_dir)
    )
    return (
        Workspace(spark, output_dir)
        .stage("cross_sums", lambda: sums_df, partition_by="split")
        .drop("split")
    )


def compute_segment_statistics(enriched_purchases: KeyedRows) -> DataFrame:
    """Compute the ``SEGMENT_STATISTICS`` for each card and segment with at least one purchase."""
    ranges = compute_value_ranges(enriched_purchases.rows, list(SEGMENT_STATISTICS))

    def summarize_per_card(df: DataFrame) -> DataFrame:
        segmented_df = explode_subsets(df, "segment", segment_conditions())
        return summarize(
            segmented_df,
            ["card_id", "segment"],
            SEGMENT_STATISTICS,
            ranges,
            partition_key="card_id",
        )

    return enriched_purchases.aggregate(summarize_per_card)


def segment_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute 112 statistics of each card's enriched purchases for the ``hist``, ``new`` and ``all`` segments."""
    return compute_segment_statistics(
        key_by_card(stage_enriched_purchases(Workspace(spark, output_dir), data_dir))
    )


class _FeatureStages(NamedTuple):
    """The encoded cards and the three staged groups of combinatorial features, with nulls filled with 0."""

    cards: DataFrame
    own_columns: FeatureBlock
    cross_sums: DataFrame
    segments: FeatureBlock


def _stage_feature_tables(workspace: Workspace, data_dir: str) -> _FeatureStages:
    cards_df, enriched_df = run_concurrently(
        workspace.spark,
        lambda: stage_encoded_cards(workspace, data_dir),
        lambda: stage_enriched_purchases(workspace, data_dir),
    )
    sums_df, stats_df = run_concurrently(
        workspace.spark,
        lambda: workspace.stage(
            "cross_sums",
            lambda: compute_cross_sums(key_by_card(enriched_df), cards_df),
            partition_by="split",
        ),
        lambda: workspace.stage(
            "segment_stats",
            lambda: compute_segment_statistics(key_by_card(enriched_df)),
        ),
    )
    card_features = FeatureBlock.from_table(
        cards_df.select("card_id", *CARD_COLUMNS).fillna(0), "card_id"
    )
    segment_features = FeatureBlock.from_subsets(
        stats_df.fillna(0), "card_id", "segment", _SEGMENT_NAME_TEMPLATES
    )
    return _FeatureStages(cards_df, card_features, sums_df, segment_features)


def long_combinatorial_features(workspace: Workspace, data_dir: str) -> LongFeatures:
    """Return the non-zero cells of ``combinatorial_features`` in long format, for categories of any cardinality."""
    stages = _stage_feature_tables(workspace, data_dir)
    cross_features = LongFeatures.from_levels(
        stages.cross_sums, "card_id", _CROSS_LEVEL_KEYS, CROSS_MEASURES
    )
    dense_features = LongFeatures.from_block(
        FeatureBlock.side_by_side([stages.own_columns, stages.segments])
    )
    return LongFeatures.side_by_side([dense_features, cross_features])


def combinatorial_features(workspace: Workspace, data_dir: str) -> FeatureMatrix:
    """Return each card's encoded columns, cross sums and segment statistics, with missing values filled with 0.

    The features are read from a packed staging table, which is written first if the workspace does not have it.
    """

    def write_packed_features() -> None:
        stages = _stage_feature_tables(workspace, data_dir)
        cross_features = FeatureBlock.from_levels(
            stages.cross_sums, "card_id", _CROSS_LEVEL_KEYS, CROSS_MEASURES
        )
        features = FeatureBlock.side_by_side(
            [stages.own_columns, cross_features, stages.segments]
        )
        workspace.write(
            _PACKED,
            features.gathered(stages.cards.select("card_id", "split", "target")),
        )
        workspace.report(_PACKED, features.names)

    workspace.run_once(_PACKED, write_packed_features)
    return FeatureMatrix.from_gathered(
        workspace.read(_PACKED), workspace.read_report(_PACKED), fill=0.0
    )


def combinatorial_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write wide train and test tables of encoded cards, cross sums and segment statistics, without nulls.

    Returns the written tables in long format, with one row per card and non-zero cell.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    write_feature_tables(workspace, _WIDE, combinatorial_features(workspace, data_dir))
    return unpivot_with_labels(read_feature_tables(workspace, _WIDE)).where(
        F.abs("value") > ZERO_TOLERANCE
    )


def feature_sparsity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the fraction of zero cells in the wide combinatorial train table, including ``card_id`` and ``target``.

    Only non-zero cells are counted, so the wide table is never materialized.
    """
    features = long_combinatorial_features(
        open_workspace(spark, data_dir, output_dir), data_dir
    )
    train_df = read_cards(spark, data_dir, "train").select("card_id", "target")
    features_with_target = LongFeatures.side_by_side(
        [
            features,
            LongFeatures.from_block(FeatureBlock.from_table(train_df, "card_id")),
        ]
    )
    row_count, numeric_column_count = (
        lit(df.count()).cast("bigint") for df in (train_df, features_with_target.names)
    )
    nonzero_counts_df = (
        features_with_target.cells.where(F.abs("value") > ZERO_TOLERANCE)
        .groupBy("card_id")
        .count()
    )
    # Use an inner join: Spark would push a semi-join below the aggregation and shuffle every cell.
    totals_df = nonzero_counts_df.join(
        train_df.select("card_id").distinct(), "card_id"
    ).agg(
        row_count.alias("row_count"),
        (numeric_column_count + 1).alias("column_count"),
        (row_count * numeric_column_count - zeroifnull(F.sum("count"))).alias(
            "zero_cells"
        ),
    )
    return totals_df.withColumn(
        "sparsity", expr("try_divide(zero_cells, row_count * column_count)")
    )
