"""Test the generic operators against NumPy and hand-computed values, below and above their size limits."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from cardscope.operators import bounded, encoding
from cardscope.operators.aggregates import summarize, compute_value_ranges
from cardscope.operators.bounded import create_local_table
from cardscope.operators.cleaning import (
    cap_infinity,
    fit_narrow_types,
    impute_mean,
    filter_names_by_substrings,
)
from cardscope.operators.matrix import FeatureBlock
from cardscope.operators.ordering import add_row_numbers
from cardscope.operators.quantiles import (
    discrete_quantile,
    summarize_distribution,
    floor_index_quantile,
    interpolated_quantile,
)
from tests.support.tables import collect_records


@pytest.fixture(params=[1024, 1], ids=["as constants", "as tables"])
def inline_limit(request, monkeypatch, split_hot_keys):
    monkeypatch.setattr(encoding, "MAX_INLINE_VALUES", request.param)


@pytest.mark.parametrize("few_values", [True, False])
def test_quantiles_match_numpy(spark, split_hot_keys, few_values):
    rng = random.Random(5)
    groups = {
        "single": [4.0],
        "ties": [1.0, 1.0, 1.0, 2.0],
        "huge": [1e9 + rng.gauss(0, 1) for _ in range(2001)],
    }
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    quantiles = {
        "linear": interpolated_quantile(3, 10),
        "indexed": floor_index_quantile(3, 4),
        "covering": discrete_quantile(3, 4),
    }
    df = create_local_table(spark, pairs, "key string, x double")
    actual = collect_records(
        summarize_distribution(df, ["key"], "x", quantiles, few_values=few_values),
        "key",
    )
    for key, values in groups.items():
        assert actual[key]["linear"] == pytest.approx(
            np.quantile(values, 0.3), rel=1e-15
        )
        assert actual[key]["indexed"] == sorted(values)[len(values) * 3 // 4]
        assert actual[key]["covering"] == np.quantile(
            values, 0.75, method="inverted_cdf"
        )
        assert actual[key]["std"] == (
            pytest.approx(np.std(values, ddof=1)) if len(values) > 1 else None
        )


def test_distinct_counts_preserve_column_types_and_ignore_nulls(spark):
    rows = [
        ("a", 1, 2**53, "1"),
        ("a", 65, 2**53 + 1, "1 "),
        ("a", None, None, None),
        ("b", None, None, None),
    ]
    df = create_local_table(
        spark, rows, "key string, small int, large bigint, word string"
    )
    spec = dict.fromkeys(["small", "large", "word"], ["nunique"])
    assert compute_value_ranges(df, list(spec)) == {}
    for ranges in ({}, compute_value_ranges(df, list(spec), widest=100)):
        assert sorted(map(tuple, summarize(df, ["key"], spec, ranges).collect())) == [
            ("a", 2, 2, 2),
            ("b", 0, 0, 0),
        ]


def test_ordinal_encoding_follows_sort_order_of_each_type(spark, inline_limit):
    rows = [(0, 2, "ｚ"), (1, 10, "😀"), (2, -1, "B"), (3, None, "a"), (4, 2, None)]
    df = create_local_table(spark, rows, "row_id int, number int, word string")
    encoded_df = encoding.ordinal_encode(df, ["number", "word"], ["row_id"])
    assert sorted(map(tuple, encoded_df.collect())) == [
        (0, 1, 2),
        (1, 2, 3),
        (2, 0, 0),
        (3, None, 1),
        (4, 1, None),
    ]


def test_mean_encoding_returns_null_for_null_and_unseen_categories(spark, inline_limit):
    schema = "row_id int, level string, x double"
    train_df = create_local_table(
        spark, [(0, "a", 1.0), (1, "a", 2.0), (2, "b", None), (3, None, 9.0)], schema
    )
    df = train_df.union(create_local_table(spark, [(4, "unseen", 5.0)], schema))
    actual = collect_records(
        encoding.GroupMeanEncoder.fit(train_df, ["level"], "x").attach(
            df, "{}_mean", ["row_id"]
        ),
        "row_id",
    )
    assert [actual[row_id]["level_mean"] for row_id in range(5)] == [
        1.5,
        1.5,
        None,
        None,
        None,
    ]


def test_rows_are_numbered_without_gaps_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    values = random.Random(2).sample(range(10_000), 500)
    numbered_df, count = add_row_numbers(
        create_local_table(spark, zip(values), "x int"), [desc("x")], "place"
    )
    assert count == len(values)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [(row.place, row.x) for row in numbered_df.collect()] == list(
        enumerate(sorted(values, reverse=True))
    )


def test_positive_infinity_is_capped_at_same_value_in_all_columns(spark):
    df = create_local_table(
        spark,
        [(1.0, 7.0), (math.inf, -math.inf), (None, math.inf)],
        "a double, b double",
    )
    assert list(map(tuple, cap_infinity(df, ["a", "b"]).collect())) == [
        (1, 7),
        (7, -math.inf),
        (None, 7),
    ]


def test_imputation_leaves_all_null_column_unchanged(spark):
    df = create_local_table(
        spark, [(1, None), (2, None), (None, None)], "a int, b double"
    )
    assert list(map(tuple, impute_mean(df, ["a", "b"]).collect())) == [
        (1, None),
        (2, None),
        (1.5, None),
    ]


def test_downcasting_requires_values_strictly_within_type_bounds(spark):
    schema = "a int, b int, c bigint, d double, e double, f int"
    df = create_local_table(
        spark, [(126, 127, 2**63 - 1, 1e30, math.inf, None)], schema
    )
    types = [column.narrow_type for column in fit_narrow_types(df)]
    assert types == ["tinyint", "smallint", "bigint", "float", "double", "int"]


def test_name_filter_requires_all_substrings_of_any_rule():
    assert filter_names_by_substrings(
        ["a_b", "a_c", "b", "d"], [("a", "b"), ("d",)]
    ) == ["a_b", "d"]


def test_combining_blocks_rejects_duplicate_feature_names(spark):
    block = FeatureBlock.from_table(
        create_local_table(spark, [("a", 1)], "key string, x int"), "key"
    )
    with pytest.raises(ValueError, match="share names"):
        FeatureBlock.side_by_side([block, block])


def test_pivot_raises_when_levels_exceed_column_limit(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_COLUMNS", 3)
    assert len(bounded.collect_pivot_levels(spark.range(3), "the pivot")) == 3
    with pytest.raises(ValueError, match="the pivot would need over 3"):
        bounded.collect_pivot_levels(spark.range(4), "the pivot")


@pytest.mark.parametrize("ranges", [{"x": range(-3, 9)}, {"x": range(-3, 900)}, {}])
def test_histogram_and_value_count_medians_match(spark, ranges):
    groups = {
        "even": [8, -3, 1, 2],
        "odd": [8, 8, -3],
        "low": [-3],
        "gaps": [None, 4, 7],
        "none": [None],
    }
    df = create_local_table(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x int",
    )
    medians = dict(summarize(df, ["key"], {"x": ["median"]}, ranges).collect())
    assert medians == {"even": 1.5, "odd": 8, "low": -3, "gaps": 5.5, "none": None}
