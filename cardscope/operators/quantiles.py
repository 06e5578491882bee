"""Exact moments and quantiles per key, computed from value counts.

A quantile's probability ``q`` is passed as a numerator and denominator, so its index uses integer arithmetic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cardscope.operators.groups import Groups, RegularGroups
from cardscope.operators.keyed import KeyedRows
from cardscope.operators.relational import alias_columns
from cardscope.runtime.scratch import materialize


def _value_at_index_sql(index: str) -> str:
    """Build SQL for the value at a zero-based index among the key's ``_n`` values in ascending order."""
    return f"min(IF(_up_to > least({index}, _n - 1), _value, NULL))"


def floor_index_quantile(numerator: int, denominator: int) -> Column:
    """Return the quantile defined as the value at zero-based index ``floor(n * q)``."""
    return expr(_value_at_index_sql(f"_n * {numerator} DIV {denominator}"))


def discrete_quantile(numerator: int, denominator: int) -> Column:
    """Return the quantile defined as the smallest value whose cumulative distribution is at least ``q``."""
    return expr(_value_at_index_sql(f"(_n * {numerator} - 1) DIV {denominator}"))


def interpolated_quantile(numerator: int, denominator: int) -> Column:
    """Return the quantile at zero-based position ``(n - 1) * q``, interpolating linearly between adjacent values."""
    index = f"(_n - 1) * {numerator} DIV {denominator}"
    lower = _value_at_index_sql(index)
    upper = _value_at_index_sql(f"{index} + 1")
    return expr(
        f"{lower} + ({upper} - {lower}) * ((max(_n) - 1) * {numerator} % {denominator} / {denominator})"
    )


def summarize_distribution(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, Column],
    *,
    few_values: bool = False,
) -> DataFrame:
    """Compute ``count``, ``sum``, ``mean``, ``std``, ``min``, ``max`` and the named quantiles per key.

    Keys with only null values are omitted. Value counts are computed first, and keys with very many
    distinct values are ranked in buckets. Detecting such keys requires materializing the counts;
    set ``few_values`` to skip this when there are known to be none.
    """
    counts_df = (
        df.where(col(column).isNotNull())
        .groupBy(*keys, col(column).cast("double").alias("_value"))
        .agg(count("*").alias("_count"))
    )

    def compute_stats(groups: Groups) -> DataFrame:
        ranked = groups.with_running_totals(["_value"], _up_to=col("_count"))
        ranked = ranked.with_aggregates(
            _n=F.sum("_count"), _sum=expr("sum(_value * _count)")
        )
        return ranked.rows.groupBy(*keys).agg(
            expr("max(_n) AS count"),
            expr("max(_sum) AS sum"),
            expr("max(_sum) / max(_n) AS mean"),
            expr(
                "sqrt(try_divide(sum(_count * pow(_value - _sum / _n, 2)), max(_n) - 1)) AS std"
            ),
            expr("min(_value) AS min"),
            expr("max(_value) AS max"),
            *alias_columns(quantiles),
        )

    if few_values:
        return compute_stats(RegularGroups(counts_df, keys))
    return KeyedRows.of(materialize(counts_df), keys).per_part(compute_stats)
