"""Data quality checks on the source tables: keys, referential integrity, schema conformance and attribute conflicts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from cardscope.operators.bounded import create_local_table
from cardscope.operators.hot_keys import HotKeys, lookup
from cardscope.operators.partitioning import repartition_by_keys
from cardscope.operators.relational import explode_records, union_all
from cardscope.plans.encoded_tables import merchant_bands
from cardscope.sources.schemas import (
    PURCHASE_TABLES,
    PURCHASE_SCHEMA,
    SOURCE_TABLES,
    SPLIT_TABLES,
)
from cardscope.sources.tables import (
    read_with_inferred_schema,
    read_purchases,
    read_table,
)

# Merchant attributes that appear in both the purchase tables and the merchant listings.
MERCHANT_ATTRIBUTES = (
    "merchant_category_id",
    "subsector_id",
    "category_1",
    "city_id",
    "state_id",
    "category_2",
)

# Approximate memory cost, relative to a typical row, of using a full purchase row as a grouping key.
_FULL_PURCHASE_ROW_WEIGHT = 4


def _count_rows_per_key(tables: Mapping[str, DataFrame], keys: list[str]) -> DataFrame:
    """Return one row per distinct key across all tables, with a row count column for each table."""
    tagged_df = union_all(
        df.select(*keys, lit(1).alias(name)) for name, df in tables.items()
    )
    return tagged_df.groupBy(*keys).agg(*(count(name).alias(name) for name in tables))


def _evaluate_checks(
    counts_df: DataFrame, checks: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per check by summing its ``(checked, failed)`` SQL expressions over ``counts_df``."""

    def sum_or_zero(expr: str) -> Column:
        return F.expr(f"coalesce(sum(bigint({expr})), 0)")

    results = (
        {
            "check_name": name,
            "checked": sum_or_zero(checked),
            "failed": sum_or_zero(failed),
        }
        for name, (checked, failed) in checks.items()
    )
    return counts_df.select(explode_records(results))


def _repeats(table: str) -> tuple[str, str]:
    """Build a uniqueness check that counts all but one row per key as failures."""
    return table, f"greatest({table} - 1, 0)"


def audit_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate keys, overlapping splits, duplicate purchases and orphaned foreign keys.

    IDs are counted per table before they are compared, so no check joins purchases. Failed
    checks are reported without failing the job.
    """
    table_names = (
        SPLIT_TABLES
        | PURCHASE_TABLES
        | {"template": "score_template", "listings": "merchants"}
    )
    tables = {
        name: read_table(spark, data_dir, table) for name, table in table_names.items()
    }

    def count_by_key(keys: list[str], *names: str) -> DataFrame:
        return _count_rows_per_key({name: tables[name] for name in names}, keys)

    def count_identical_purchases(source: str) -> DataFrame:
        # Nearly all purchases are distinct, so map-side aggregation would just hold a whole input split in memory.
        weighted_row_count = tables[source].count() * _FULL_PURCHASE_ROW_WEIGHT
        repartitioned_df = repartition_by_keys(
            tables[source],
            ["card_id", "merchant_id", "purchase_date"],
            weighted_row_count,
        )
        return _count_rows_per_key({source: repartitioned_df}, PURCHASE_SCHEMA.names)

    card_checks = {
        **{f"{split}_unique": _repeats(split) for split in SPLIT_TABLES},
        "splits_disjoint": ("train + test > 0", "train > 0 AND test > 0"),
        "template_matches": ("template + test > 0", "(template > 0) != (test > 0)"),
        **{
            f"{source}_card_known": (source, f"IF(train + test = 0, {source}, 0)")
            for source in PURCHASE_TABLES
        },
    }
    merchant_checks = {
        "merchant_unique": _repeats("listings"),
        **{
            f"{source}_merchant_known": (source, f"IF(listings = 0, {source}, 0)")
            for source in PURCHASE_TABLES
        },
    }
    results = [
        _evaluate_checks(
            count_by_key(["card_id"], *SPLIT_TABLES, "template", *PURCHASE_TABLES),
            card_checks,
        ),
        _evaluate_checks(
            count_by_key(["merchant_id"], "listings", *PURCHASE_TABLES).dropna(
                subset="merchant_id"
            ),
            merchant_checks,
        ),
        *(
            _evaluate_checks(
                count_identical_purchases(source),
                {f"{source}_no_repeats": _repeats(source)},
            )
            for source in PURCHASE_TABLES
        ),
    ]
    return union_all(results).withColumn("passed", col("failed") == 0)


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source tables' stored columns with the data dictionary, by exact name.

    ``column_role`` is null unless the dictionary entries agree on it. ``shared`` flags the columns that
    merchants and new purchases have in common, which would collide in a join.
    """
    stored_columns = {
        table: read_with_inferred_schema(spark, data_dir, table).columns
        for table in SOURCE_TABLES
    }
    other_side_columns = {
        "merchants": stored_columns[PURCHASE_TABLES["new"]],
        PURCHASE_TABLES["new"]: stored_columns["merchants"],
    }
    stored_df = create_local_table(
        spark,
        [
            (table, name, name in other_side_columns.get(table, ()))
            for table, names in stored_columns.items()
            for name in names
        ],
        "table_name string, column_name string, shared boolean",
    )
    dictionary_df = read_table(spark, data_dir, "data_dictionary")
    documented_df = dictionary_df.groupBy("table_name", "column_name").agg(
        count("*").alias("entries"),
        F.expr(
            "IF(min(column_role) = max(column_role), min(column_role), NULL) AS column_role"
        ),
    )
    status = (
        when(isnull("entries"), "undocumented")
        .when(isnull("shared"), "absent")
        .otherwise("ok")
    )
    return (
        stored_df.join(documented_df, ["table_name", "column_name"], "full")
        .select(
            "table_name",
            "column_name",
            status.alias("status"),
            "entries",
            "column_role",
            "shared",
        )
        .fillna({"entries": 0, "shared": False})
    )


def merchant_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct attribute combinations and purchases that conflict with the first listing, per source and merchant."""
    attributes = struct(*MERCHANT_ATTRIBUTES)
    merchants_df = read_table(spark, data_dir, "merchants")
    first_listings_df = merchants_df.groupBy("merchant_id").agg(
        count("*").alias("listings"),
        min_by(attributes, "row_order").alias("description"),
    )
    # Including the attributes in the join key reduces skew from merchants with many attribute combinations.
    merchant_counts_df = (
        read_purchases(spark, data_dir)
        .dropna(subset="merchant_id")
        .groupBy("source", "merchant_id", *MERCHANT_ATTRIBUTES)
        .count()
        .withColumn("description", attributes)
        .join(first_listings_df, ["merchant_id", "description"], "left")
        .groupBy("source", "merchant_id")
        .agg(
            F.sum("count").alias("purchases"),
            count("*").alias("descriptions"),
            F.expr("sum(IF(listings IS NULL, count, 0)) AS unmatched"),
        )
    )
    return merchant_counts_df.join(first_listings_df, "merchant_id", "left").select(
        "source",
        "merchant_id",
        "purchases",
        "descriptions",
        zeroifnull("listings").alias("listings"),
        when(col("listings") > 0, col("unmatched")).alias("disagreeing"),
    )


def _get_first_purchase_value(
    spark: SparkSession, data_dir: str, column: str
) -> str | None:
    """Return the first non-null value of a column in the historical purchases, ordered by ``txn_id``."""
    history_df = read_purchases(spark, data_dir, "historical").dropna(subset=column)
    return history_df.agg(min_by(column, "txn_id")).first()[0]


def lookup_card_history(
    spark: SparkSession, data_dir: str, card_id: str | None = None
) -> DataFrame:
    """Return a card's raw historical and new purchases, joined with merchant size bands.

    ``card_id`` defaults to the first card in the historical purchases.
    """
    if card_id is None:
        card_id = _get_first_purchase_value(spark, data_dir, "card_id")
    purchases_df = read_purchases(spark, data_dir).where(col("card_id") == card_id)
    bands_df = merchant_bands(read_table(spark, data_dir, "merchants"))
    return lookup(
        purchases_df, bands_df, HotKeys.find(purchases_df, ["merchant_id"]), ["txn_id"]
    ).select(
        "source",
        "txn_id",
        "card_id",
        "authorized_flag",
        "merchant_id",
        "purchase_date",
        "purchase_amount",
        "most_recent_sales_range",
        "most_recent_purchases_range",
    )


def lookup_merchant_listings(
    spark: SparkSession, data_dir: str, merchant_id: str | None = None
) -> DataFrame:
    """Return all listings for a merchant, including duplicates.

    ``merchant_id`` defaults to the first merchant in the historical purchases.
    """
    if merchant_id is None:
        merchant_id = _get_first_purchase_value(spark, data_dir, "merchant_id")
    return read_table(spark, data_dir, "merchants").where(
        col("merchant_id") == merchant_id
    )
