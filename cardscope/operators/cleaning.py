"""Missing value handling, infinity capping and numeric downcasting."""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, when

# Substituted for +Infinity while computing the cap that replaces it.
_INFINITY_PLACEHOLDER = -99.0

# Candidate types from narrowest to widest, each with its exclusive value bounds.
_INTEGER_RANGES = {
    name: (-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
    for name, bits in (("tinyint", 8), ("smallint", 16), ("int", 32), ("bigint", 64))
}
_FLOAT32_MAX = (2 - 2**-23) * 2.0**127
_FLOAT_RANGES = {"float": (-_FLOAT32_MAX, _FLOAT32_MAX)}


def map_values(
    value: Column, mapping: Mapping, default: Column | None = None
) -> Column:
    """Look up ``value`` in ``mapping``, falling back to ``default``. Mapping keys and values may be None."""
    result = lit(None) if default is None else default
    for old, new in mapping.items():
        result = when(value.eqNullSafe(old), new).otherwise(result)
    return result


def drop_missing(df: DataFrame, sentinels: Mapping[str, Collection]) -> DataFrame:
    """Drop rows in which any column is null or equals one of that column's ``sentinels``."""
    valid_df = df.dropna()
    for column, sentinel_values in sentinels.items():
        valid_df = valid_df.where(~col(column).isin(*sentinel_values))
    return valid_df


def cap_infinity(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace +Infinity in ``columns`` with a shared cap: the maximum of the other values across those columns."""

    def replace_infinity(column: str, replacement: float | None) -> Column:
        return when(col(column) == math.inf, replacement).otherwise(col(column))

    max_values = df.agg(
        *(F.max(replace_infinity(column, _INFINITY_PLACEHOLDER)) for column in columns)
    ).first()
    cap = max((value for value in max_values if value is not None), default=None)
    return df.withColumns({column: replace_infinity(column, cap) for column in columns})


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and fill nulls with each column's mean."""
    means = df.agg(*map(avg, columns)).first()
    imputed = {
        column: coalesce(col(column).cast("double"), lit(mean))
        for column, mean in zip(columns, means)
    }
    return df.withColumns(imputed)


def filter_names_by_substrings(
    names: Iterable[str], rules: Sequence[Sequence[str]]
) -> list[str]:
    """Return the names that contain every substring of at least one rule."""
    return [
        name
        for name in names
        if any(all(substring in name for substring in rule) for rule in rules)
    ]


class NarrowType(NamedTuple):
    """A column's minimum and maximum, and the narrowest type it can be downcast to."""

    column_name: str
    minimum: float | None
    maximum: float | None
    narrow_type: str


def fit_narrow_types(df: DataFrame) -> list[NarrowType]:
    """For each integer or double column, find the narrowest type whose range strictly contains its values."""
    numeric_types = {
        name: data_type
        for name, data_type in df.dtypes
        if data_type in (*_INTEGER_RANGES, "double")
    }
    bounds = df.agg(
        *(array(F.min(name), F.max(name)) for name in numeric_types)
    ).first()
    narrow_types = []
    for (name, data_type), (min_value, max_value) in zip(numeric_types.items(), bounds):
        if min_value is None:
            narrow_types.append(NarrowType(name, None, None, data_type))
            continue
        ranges = _FLOAT_RANGES if data_type == "double" else _INTEGER_RANGES
        valid_types = (
            candidate
            for candidate, (low, high) in ranges.items()
            if low < min_value and max_value < high
        )
        narrow_types.append(
            NarrowType(
                name, float(min_value), float(max_value), next(valid_types, data_type)
            )
        )
    return narrow_types


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {name: col(name).cast(data_type) for name, data_type in column_types.items()}
    )
