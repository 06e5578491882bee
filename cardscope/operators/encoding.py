"""Categorical encoding: ordinal encoding, one-hot encoding, binning and mean encoding.

Fitted state is inlined as literals when small, and kept as a DataFrame otherwise.
``row_id`` arguments name the columns that uniquely identify a row, used to salt joins on skewed values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, avg, broadcast, col, get, lit, nullif

from cardscope.functions.arithmetic import constant_array
from cardscope.operators.bounded import collect_if_small, localize_if_small
from cardscope.operators.hot_keys import HotKeys, lookup
from cardscope.operators.melting import ITEM_COLUMN, has_value, melt
from cardscope.operators.ordering import add_row_numbers
from cardscope.operators.relational import explode_records
from cardscope.runtime.scratch import materialize

MAX_INLINE_VALUES = 1024
_CODE_COLUMN = "_code"


@dataclass(frozen=True)
class Dictionary:
    """A column's distinct non-null values in ascending order: a list for low cardinality, otherwise a DataFrame."""

    column: str
    size: int
    values: list | DataFrame

    def encode(
        self, rows: DataFrame, row_id: Sequence[str], name: str | None = None
    ) -> DataFrame:
        """Encode values as zero-based ranks, in place or as column ``name``. Null and unseen values map to null."""
        name = name or self.column
        if isinstance(self.values, DataFrame):
            encoded_df = lookup(
                rows, self.values, HotKeys.find(rows, [self.column]), row_id
            )
            return (
                encoded_df.select(*rows.columns, _CODE_COLUMN)
                .withColumn(name, col(_CODE_COLUMN))
                .drop(_CODE_COLUMN)
            )
        position = array_position(
            constant_array(self.values, dict(rows.dtypes)[self.column]),
            col(self.column),
        )
        return rows.withColumn(name, (nullif(position, lit(0)) - 1).cast("int"))


def fit_dictionaries(rows: DataFrame, columns: Sequence[str]) -> list[Dictionary]:
    """Fit one dictionary per string or numeric column, in a single scan unless cardinality is high."""
    melted_df, slots = melt(rows, [], columns)
    distinct_rows = collect_if_small(
        melted_df.where(has_value(slots)).distinct(), MAX_INLINE_VALUES
    )
    if distinct_rows is None:
        return [_fit_large_dictionary(rows, column) for column in columns]
    values_by_column: list[list] = [[] for _ in columns]
    for row in distinct_rows:
        values_by_column[row[ITEM_COLUMN]] += [
            row[slot] for slot in slots if row[slot] is not None
        ]
    return [
        Dictionary(column, len(values), sorted(values))
        for column, values in zip(columns, values_by_column)
    ]


def _fit_large_dictionary(rows: DataFrame, column: str) -> Dictionary:
    codes_df, size = add_row_numbers(
        rows.select(column).dropna().distinct(), [column], _CODE_COLUMN
    )
    return Dictionary(
        column, size, codes_df.withColumn(_CODE_COLUMN, col(_CODE_COLUMN).cast("int"))
    )


def ordinal_encode(
    rows: DataFrame, columns: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Replace each value with its zero-based rank among the column's distinct values."""
    for dictionary in fit_dictionaries(rows, columns):
        rows = dictionary.encode(rows, row_id)
    return rows


def one_hot_encode(
    rows: DataFrame, columns: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Return a sparse one-hot encoding: one ``(*row_id, column_name, level, slot, width)`` row per active indicator.

    Slots are numbered in column order, then in ascending value order within each column.
    """
    indicators, width = [], 0
    for dictionary in fit_dictionaries(rows, columns):
        column = dictionary.column
        code_col = f"_code_of_{dictionary.column}"
        rows = dictionary.encode(rows, row_id, code_col)
        indicators.append(
            {
                "column_name": column,
                "level": col(column).cast("string"),
                "slot": col(code_col) + width,
            }
        )
        width += dictionary.size
    return (
        rows.select(*row_id, explode_records(indicators))
        .dropna(subset="slot")
        .withColumn("width", lit(width))
    )


def bin_columns(value: Column, edges: Sequence[float]) -> dict[str, Column]:
    """Build expressions for ``bin`` (the number of distinct edges <= ``value``) and its lower and upper edges."""
    sorted_edges = sorted(set(edges))
    index = sum(((value >= edge).cast("int") for edge in sorted_edges), lit(0))
    bounds = constant_array(sorted_edges, "double")
    return {
        "bin": index,
        "lower_edge": get(bounds, index - 1),
        "upper_edge": get(bounds, index),
    }


@dataclass(frozen=True)
class GroupMeanEncoder:
    """Encodes each level of several dimensions as the mean of a measure, computed per ``within`` group.

    Dimensions usually have a few very large levels, so the means are aggregated and joined back.
    A window would shuffle all rows of a level into a single task.
    """

    means: DataFrame
    dimensions: Sequence[str]
    within: Sequence[str]
    are_few: bool

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        dimensions: Sequence[str],
        measure: str,
        within: Sequence[str] = (),
    ) -> Self:
        """Compute the means for all dimensions in a single scan."""
        grouping_sets = [[*within, dimension] for dimension in dimensions]
        means_df = rows.groupingSets(grouping_sets, *within, *dimensions).agg(
            avg(measure).alias("_mean")
        )
        return cls.of(means_df, dimensions, within)

    @classmethod
    def of(
        cls, means_df: DataFrame, dimensions: Sequence[str], within: Sequence[str] = ()
    ) -> Self:
        """Create an encoder from precomputed means, such as those saved from an earlier fit."""
        local_df = localize_if_small(means_df, MAX_INLINE_VALUES)
        return cls(
            materialize(means_df) if local_df is None else local_df,
            dimensions,
            within,
            are_few=local_df is not None,
        )

    def attach(
        self, rows: DataFrame, name_pattern: str, row_id: Sequence[str]
    ) -> DataFrame:
        """Add one mean-encoded column per dimension. Null and unseen levels map to null."""
        encoded_df = rows
        for dimension in self.dimensions:
            join_keys = [*self.within, dimension]
            mean = col("_mean").alias(name_pattern.format(dimension))
            level_means_df = self.means.dropna(subset=dimension).select(
                *join_keys, mean
            )
            if self.are_few:
                encoded_df = encoded_df.join(
                    broadcast(level_means_df), join_keys, "left"
                )
            else:
                encoded_df = lookup(
                    encoded_df, level_means_df, HotKeys.find(rows, join_keys), row_id
                )
        return encoded_df
