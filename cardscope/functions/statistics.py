"""Statistical expressions. All aggregates ignore nulls and support partial aggregation before a shuffle.

Aggregates used hundreds of times per query are built as SQL strings, which take a single JVM
call, whereas a ``Column`` expression tree takes one per node.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    exp,
    expr,
    log,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from cardscope.functions.arithmetic import clip
from cardscope.functions.text import quoted

# Number of distinct values that a positive bigint bitmask can represent.
VALUES_PER_MASK = 63

_MIN_PROBABILITY = 1e-15


def _adjusted_skew(count: str, is_constant: str, skewness: str) -> str:
    adjusted = f"{skewness} * sqrt({count} * ({count} - 1D)) / ({count} - 2)"
    return f"CASE WHEN {count} < 3 THEN NULL WHEN {is_constant} THEN 0D ELSE {adjusted} END"


def _generic_aggregates(x: str) -> dict[str, str]:
    return {
        "size": "count(*)",
        "count": f"count({x})",
        "sum": f"coalesce(sum({x}), 0)",
        "mean": f"avg({x})",
        "min": f"min({x})",
        "max": f"max({x})",
        "std": f"stddev_samp({x})",
        "var": f"var_samp({x})",
        "skew": _adjusted_skew(f"count({x})", f"min({x}) = max({x})", f"skewness({x})"),
    }


def _small_range_aggregates(x: str, lower: int) -> dict[str, str]:
    """Build SQL aggregates for a small integer range from a count, three power sums and a bitmask.

    These five integers are a third of the aggregation state of Spark's built-ins and need no per-row division.
    """
    offset, n = f"({x} - {lower})", f"count({x})"
    s1, s2, s3 = (f"sum({' * '.join([offset] * power)})" for power in (1, 2, 3))
    mask = f"bit_or(shiftleft(1L, {offset}))"
    second_moment = f"(1D * {n} * {s2} - 1D * {s1} * {s1})"
    third_moment = (
        f"(1D * {n} * {n} * {s3} - 3D * {n} * {s1} * {s2} + 2D * {s1} * {s1} * {s1})"
    )
    variance = f"try_divide({second_moment}, {n} * ({n} - 1D))"
    return {
        "nunique": f"bigint(coalesce(bit_count({mask}), 0))",
        "sum": f"coalesce({s1} + {n} * {lower}, 0)",
        "mean": f"try_divide({s1} + {n} * {lower}, {n})",
        "min": f"bit_count({mask} ^ ({mask} - 1)) - 1 + {lower}",
        "max": f"length(bin({mask})) - 1 + {lower}",
        "std": f"sqrt({variance})",
        "var": variance,
        "skew": _adjusted_skew(
            n,
            f"bit_count({mask}) = 1",
            f"try_divide({third_moment}, pow({second_moment}, 1.5))",
        ),
    }


def _count_distinct_integers(x: str, value_range: range) -> str:
    masks = (
        f"bit_or(IF({x} >= {lower} AND {x} < {lower + VALUES_PER_MASK}, shiftleft(1L, {x} - {lower}), 0L))"
        for lower in value_range[::VALUES_PER_MASK]
    )
    return f"bigint(coalesce({' + '.join(f'bit_count({mask})' for mask in masks)}, 0))"


def _median_of_integers(x: str, value_range: range) -> str:
    """Build SQL for the exact median from a cumulative histogram, whose counts support partial aggregation."""

    def value_at(index: str) -> str:
        return " + ".join(
            [
                str(value_range.start),
                *(f"int(count_if({x} <= {v}) <= {index})" for v in value_range[:-1]),
            ]
        )

    median = (
        f"({value_at(f'(count({x}) - 1) DIV 2')} + {value_at(f'count({x}) DIV 2')}) / 2"
    )
    return f"IF(count({x}) > 0, {median}, NULL)"


def build_aggregate(
    statistic: str, column: str, value_range: range | None = None
) -> Column:
    """Build the aggregate expression for ``statistic`` over ``column``.

    ``size`` counts rows and ``count`` counts non-null values. ``sum`` is 0 if there are no values.
    ``std`` and ``var`` are sample statistics. ``skew`` is the adjusted Fisher-Pearson coefficient:
    null for fewer than three values, and 0 for constant input. Pass ``value_range`` for an integer
    column with known bounds to enable the exact distinct count ``nunique``. A range of at most
    ``VALUES_PER_MASK`` values also enables ``median`` and uses cheaper expressions.
    """
    x = quoted(column)
    sql_exprs = _generic_aggregates(x)
    if value_range is not None and len(value_range) <= VALUES_PER_MASK:
        sql_exprs |= _small_range_aggregates(x, value_range.start) | {
            "median": _median_of_integers(x, value_range)
        }
    elif value_range is not None:
        sql_exprs["nunique"] = _count_distinct_integers(x, value_range)
    if statistic not in sql_exprs:
        raise ValueError(
            f"unknown statistic {statistic!r}; choose from {sorted(sql_exprs)}"
        )
    return expr(sql_exprs[statistic])


def value_bitmask(column: str) -> Column:
    """Aggregate an integer column into a bitmask of its distinct values. Requires max - min < 64 in each group."""
    return expr(f"coalesce(bit_or(shiftleft(1L, int({quoted(column)} & 63))), 0L)")


def row_stddev(columns: Sequence[str]) -> Column:
    """Compute the row-wise sample standard deviation across ``columns``, ignoring nulls."""
    values = [col(column).cast("double") for column in columns]
    non_null_count = sum(value.isNotNull().cast("int") for value in values)
    mean = try_divide(sum(map(zeroifnull, values)), non_null_count)
    sum_of_squares = sum(zeroifnull((value - mean) ** 2) for value in values)
    return when(non_null_count > 1, sqrt(sum_of_squares / (non_null_count - 1)))


def correlation(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null; null if either is constant."""
    x = when(right.isNotNull(), left)
    y = when(left.isNotNull(), right)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )


def squared_error(label: Column, prediction: Column) -> Column:
    return (label - prediction) * (label - prediction)


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def cross_entropy(label: Column, probability: Column) -> Column:
    """Compute the log loss for a 0/1 label, clipping the probability to keep the result finite."""
    likelihood = when(label == 1, probability).when(label == 0, 1 - probability)
    return -log(clip(likelihood, _MIN_PROBABILITY, 1.0))


def rmse(label: Column, prediction: Column) -> Column:
    """Compute the root mean squared error over labelled rows."""
    return sqrt(avg(squared_error(label, prediction)))
