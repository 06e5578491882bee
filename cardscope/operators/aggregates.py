"""Compute many statistics per key in few passes, without holding a key's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when

from cardscope.functions.statistics import VALUES_PER_MASK, build_aggregate
from cardscope.functions.text import quoted
from cardscope.operators.melting import ITEM_COLUMN, has_value, melt, melt_tuples
from cardscope.operators.quantiles import summarize_distribution, interpolated_quantile

_LEVEL_STATISTICS = ("mean", "max", "std")


def compute_value_ranges(
    df: DataFrame, columns: Sequence[str], widest: int = VALUES_PER_MASK
) -> dict[str, range]:
    """Return the range of each int column in ``columns`` that spans at most ``widest`` values, using a single scan."""
    int_columns = [
        name for name, data_type in df.dtypes if name in columns and data_type == "int"
    ]
    if not int_columns:
        return {}
    bounds = df.selectExpr(
        *(f"array(min({quoted(name)}), max({quoted(name)}))" for name in int_columns)
    ).first()
    ranges = {
        name: range(low or 0, (high or 0) + 1)
        for name, (low, high) in zip(int_columns, bounds)
    }
    return {name: values for name, values in ranges.items() if len(values) <= widest}


def distinct_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the exact count of distinct non-null values per key, as ``{column}_nunique``.

    Unlike multiple ``count_distinct`` calls in one aggregation, this preserves existing partitioning by key.
    """
    melted, value_columns = melt(df, keys, columns)
    distinct_values = melted.distinct().withColumn(
        ITEM_COLUMN, when(has_value(value_columns), col(ITEM_COLUMN))
    )
    counts = [
        count_if(col(ITEM_COLUMN) == index).alias(f"{column}_nunique")
        for index, column in enumerate(columns)
    ]
    return distinct_values.groupBy(*keys).agg(*counts)


def _join_aggregates(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    partition_key: str | None,
    how: str,
) -> DataFrame:
    """Join two DataFrames with one row per key, avoiding a shuffle if they are co-partitioned by ``partition_key``."""
    if partition_key is None:
        return left.join(right.hint("merge"), list(keys), how)
    # Compare the other keys with BETWEEN, since Spark would reshuffle both sides by all equi-join keys.
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        (
            col(key) == col(alias)
            if key == partition_key
            else col(key).between(col(alias), col(alias))
        )
        for key, alias in aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(aliases).hint("merge"), join_conditions, how
    ).drop(*aliases.values())


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    spec: Mapping[str, Sequence[str]],
    ranges: Mapping[str, range] | None = None,
    partition_key: str | None = None,
) -> DataFrame:
    """Aggregate to one row per key, with a ``{column}_{statistic}`` column per entry in ``spec``. Keys must not be null.

    See ``functions.statistics.build_aggregate`` for the supported statistics. All run in one aggregation,
    except ``nunique`` on columns missing from ``ranges``, which share a second aggregation.
    Each ``median`` without a narrow range needs its own aggregation and requires low cardinality per key.
    If ``df`` is partitioned by one of the keys and the others have low cardinality, pass that key as
    ``partition_key`` to join these aggregations without another shuffle.
    """
    ranges = ranges or {}
    requested_stats = {
        f"{column}_{stat}": (column, stat)
        for column, statistics in spec.items()
        for stat in statistics
    }
    narrow_columns = [
        column for column, values in ranges.items() if len(values) <= VALUES_PER_MASK
    ]
    aggregates = []
    nunique_columns = []
    median_dfs = []
    for alias, (column, stat) in requested_stats.items():
        if stat == "nunique" and column not in ranges:
            nunique_columns.append(column)
        elif stat == "median" and column not in narrow_columns:
            distribution = summarize_distribution(
                df, keys, column, {alias: interpolated_quantile(1, 2)}, few_values=True
            )
            median_dfs.append(distribution.select(*keys, alias))
        else:
            aggregates.append(
                build_aggregate(stat, column, ranges.get(column)).alias(alias)
            )
    if not aggregates and not median_dfs:
        return distinct_counts(df, keys, nunique_columns)
    summary = df.groupBy(*keys).agg(*aggregates or [count("*")])
    for median_df in median_dfs:
        summary = _join_aggregates(summary, median_df, keys, partition_key, "left")
    if nunique_columns:
        summary = _join_aggregates(
            summary,
            distinct_counts(df, keys, nunique_columns),
            keys,
            partition_key,
            "inner",
        )
    return summary.selectExpr(*map(quoted, [*keys, *requested_stats]))


def _summarize_across_levels(
    levels: DataFrame,
    keys: Sequence[str],
    items: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Aggregate and pivot one row per key, item and level into one row per key with ``{item}_{measure}_{mean,max,std}``."""
    item_stats = summarize(
        levels, [*keys, ITEM_COLUMN], dict.fromkeys(measures, _LEVEL_STATISTICS)
    )
    pivot_exprs = [
        f"max(IF({ITEM_COLUMN} = {index}, {quoted(f'{measure}_{stat}')}, NULL)) AS {quoted(f'{item}_{measure}_{stat}')}"
        for measure in measures
        for index, item in enumerate(items)
        for stat in _LEVEL_STATISTICS
    ]
    return item_stats.groupBy(*keys).agg(*map(expr, pivot_exprs))


def summarize_level_totals(
    df: DataFrame, keys: Sequence[str], dimensions: Sequence[str], measure: str
) -> DataFrame:
    """Summarize each key's row count and ``measure`` sum across the non-null levels of each dimension."""
    melted, level_columns = melt(df, [*keys, measure], dimensions)
    level_totals = melted.groupBy(*keys, ITEM_COLUMN, *level_columns).agg(
        when(has_value(level_columns), count("*")).alias("count"),
        when(has_value(level_columns), build_aggregate("sum", measure)).alias(
            f"{measure}_sum"
        ),
    )
    return _summarize_across_levels(
        level_totals, keys, dimensions, ["count", f"{measure}_sum"]
    )


def summarize_level_distinct_counts(
    df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each key and column pair ``(a, b)``, summarize the distinct count of b across the non-null levels of a."""
    melted, (level_columns, value_columns) = melt_tuples(df, keys, pairs)
    level_counts = (
        melted.distinct()
        .groupBy(*keys, ITEM_COLUMN, *level_columns)
        .agg(
            when(has_value(level_columns), count_if(has_value(value_columns))).alias(
                "nunique"
            )
        )
    )
    return _summarize_across_levels(
        level_counts, keys, ["_".join(pair) for pair in pairs], ["nunique"]
    )
