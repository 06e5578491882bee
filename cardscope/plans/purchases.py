"""Purchase cleaning and per-purchase derived columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, exp, expr, lit, rint

from cardscope.functions.arithmetic import floor_divide, indicator
from cardscope.functions.dates import (
    DAYS_PER_MONTH,
    calendar_parts,
    elapsed_days,
    first_of_month,
    duration_columns,
)
from cardscope.operators.cleaning import map_values
from cardscope.operators.groups import Groups
from cardscope.operators.keyed import KeyedRows
from cardscope.operators.relational import explode_subsets, alias_columns
from cardscope.sources.tables import read_cards, read_purchases

# The source tables store (amount - AMOUNT_OFFSET) * AMOUNT_SCALE.
AMOUNT_SCALE = 0.00150265118
AMOUNT_OFFSET = 497.06

UNKNOWN_INSTALLMENTS = (-1, 999)
UNKNOWN_MERCHANT = "M_none"

# Daily decay factors (fraction of weight retained after one day), keyed by column name tag.
DECAY_RATES = {
    "ddgd_98": 0.98,
    "ddgd_99": 0.99,
    "wdgd_96": 0.96,
    "wdgd_97": 0.97,
    "mdgd_90": 0.90,
    "mdgd_80": 0.80,
}

# Predicates for the overlapping subsets of cleaned purchases that card features are computed over.
SUBSETS = {
    "historical": "source = 'historical'",
    "authorized": "source = 'historical' AND authorized_flag = 1",
    "declined": "source = 'historical' AND authorized_flag = 0",
    "recent": "source = 'historical' AND month_lag >= -2",
    "new": "source = 'new'",
}

DAY_COLUMN = "purchase_date_floorday"

# Approximate fan-out of a feature family: one row per subset or dimension that a purchase contributes to.
ROWS_PER_PURCHASE = 8

_CLEANED_COLUMNS = (
    "source",
    "txn_id",
    "card_id",
    "merchant_id",
    "authorized_flag",
    "category_1",
    "category_2",
    "category_3",
    "installments",
    "city_id",
    "state_id",
    "merchant_category_id",
    "subsector_id",
    "month_lag",
    "purchase_amount",
    "purchase_date",
)


@dataclass(frozen=True)
class FeatureDates:
    """Reference dates for features, fixed so that results do not depend on the run date."""

    as_of: date = date(2019, 1, 1)
    history_cutoff: date = date(2018, 3, 1)
    new_cutoff: date = date(2018, 5, 1)


def restore_amount() -> Column:
    """Convert the scaled ``purchase_amount`` back to whole currency units.

    Rounding to 8 decimal places first removes floating-point error from rescaling, so exact halves round to even.
    """
    unscaled = col("purchase_amount") / AMOUNT_SCALE + AMOUNT_OFFSET
    return rint(rint(unscaled * 1e8) / 1e8)


def month_diff(as_of: date) -> Column:
    """Return the months from the end of the card's history to ``as_of``, estimated from each purchase."""
    return floor_divide(
        elapsed_days(col("purchase_date"), lit(as_of)), DAYS_PER_MONTH
    ) + col("month_lag")


def apply_decay(amount: Column, rate: float, age_in_days: Column) -> Column:
    """Compute ``amount * rate ** age_in_days`` using ``exp``, which is much cheaper than ``pow``."""
    return amount * exp(age_in_days * math.log(rate))


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Encode flags and categories, handle sentinels and nulls, unscale amounts and add the purchase day."""
    installments = col("installments")
    return purchases.withColumns(
        {
            "authorized_flag": indicator(col("authorized_flag") == "Y"),
            "category_1": indicator(col("category_1") == "Y"),
            "category_2": coalesce(col("category_2").cast("int"), lit(1)),
            "category_3": map_values(
                col("category_3"), {None: 0, "A": 0, "B": 1, "C": 2}
            ),
            "installments": map_values(
                installments, {0: 1} | dict.fromkeys(UNKNOWN_INSTALLMENTS), installments
            ),
            "merchant_id": coalesce("merchant_id", lit(UNKNOWN_MERCHANT)),
            "purchase_amount": restore_amount(),
            DAY_COLUMN: col("purchase_date").cast("date"),
        }
    )


def key_by_card(purchases: DataFrame, fan_out: int = ROWS_PER_PURCHASE) -> KeyedRows:
    """Key raw or transformed purchases by ``card_id``, separating hot keys from regular keys."""
    return KeyedRows.of(purchases, ["card_id"], fan_out)


def read_cleaned_purchases(
    spark: SparkSession, data_dir: str, *sources: str
) -> DataFrame:
    """Read and clean purchases from the given sources (historical and new by default)."""
    return clean_purchases(read_purchases(spark, data_dir, *sources))


def is_in_subset(subset: str) -> Column:
    """Return the predicate that matches cleaned purchases in one of the ``SUBSETS``."""
    return expr(SUBSETS[subset])


def with_subset(purchases: DataFrame, subsets: Sequence[str]) -> DataFrame:
    """Explode cleaned purchases into one row per matching subset, labelled in the ``subset`` column."""
    return explode_subsets(
        purchases, "subset", {subset: is_in_subset(subset) for subset in subsets}
    )


def get_activation_dates(cards: DataFrame) -> DataFrame:
    """Return ``(card_id, activation)``, where activation is the first day of the card's first active month."""
    return cards.select(
        "card_id", first_of_month("first_active_month").alias("activation")
    )


def expand_purchases(cleaned: KeyedRows, cards: DataFrame) -> DataFrame:
    """Add calendar, tenure, recency, gap and decay columns to cleaned purchases, in one shuffle."""
    age_in_days = datediff("last_day", DAY_COLUMN)
    derived_columns = (
        calendar_parts(col("purchase_date"))
        | duration_columns(
            "purchase_{}_since_active_day", datediff(DAY_COLUMN, "activation")
        )
        | duration_columns("purchase_{}_since_reference_day", age_in_days)
        | duration_columns("purchase_{}_diff", datediff(DAY_COLUMN, "previous_day"))
        | {
            f"purchase_amount_{tag}": apply_decay(
                col("purchase_amount"), rate, age_in_days
            )
            for tag, rate in DECAY_RATES.items()
        }
    )

    def with_reference_dates(purchases: Groups) -> DataFrame:
        by_source = purchases.join(get_activation_dates(cards), "left").within("source")
        with_previous_day = by_source.with_previous(
            ["purchase_date", "txn_id"], previous_day=col(DAY_COLUMN)
        )
        return with_previous_day.with_aggregates(last_day=F.max(DAY_COLUMN)).rows

    return (
        cleaned.with_hot_rows_stored()
        .per_part(with_reference_dates)
        .select(*_CLEANED_COLUMNS, *alias_columns(derived_columns))
    )


def expand_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned historical and new purchases with calendar, tenure, recency, gap and decay columns.

    Recency and gaps are computed separately for each source. All decay rates are per day.
    """
    return expand_purchases(
        key_by_card(read_cleaned_purchases(spark, data_dir)),
        read_cards(spark, data_dir),
    )
