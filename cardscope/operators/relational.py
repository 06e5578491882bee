"""DataFrame helpers for unioning, labelling, deduplicating and reshaping rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, min_by, struct, when


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that labels each row with its source."""
    return union_all(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that expands each row into one row per record of columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def explode_subsets(
    df: DataFrame, label_column: str, subsets: Mapping[str, Column]
) -> DataFrame:
    """Emit a labelled copy of each row for every subset whose condition it matches. Subsets may overlap."""
    labels = array(*(when(condition, label) for label, condition in subsets.items()))
    matched_df = df.where(reduce(or_, subsets.values()))
    return matched_df.withColumn(label_column, explode(labels)).where(
        col(label_column).isNotNull()
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_column`` without collecting each key's rows."""
    value_columns = [column for column in df.columns if column not in keys]
    return (
        df.groupBy(*keys)
        .agg(min_by(struct(*value_columns), order_column).alias("first"))
        .select(*keys, "first.*")
    )
