"""Test that hot keys, each with a third of the rows, are detected and spread across tasks without changing results."""

import random
from collections import Counter

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from cardscope.operators.bounded import create_local_table
from cardscope.operators.groups import RegularGroups
from cardscope.operators.hot_keys import HotKeys, lookup
from cardscope.operators.keyed import KeyedRows
from cardscope.runtime.settings import MIN_PIECE_ROWS
from tests.support.tables import assert_same_table

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def rows(spark):
    """The keys ``hot`` and null each have a third of the rows. Values are sparse so that some splits are all null."""
    rng = random.Random(3)
    records = [
        (
            rng.choice(["hot", None, f"cold_{rng.randrange(200)}"]),
            rng.randrange(2),
            rng.choice([None, *range(20)]),
            row_id,
            rng.randrange(-5, 6) if rng.random() < 0.004 else None,
        )
        for row_id in rng.sample(range(NUM_ROWS), NUM_ROWS)
    ]
    return create_local_table(
        spark, records, "key string, side int, time int, row_id int, value int"
    )


@pytest.fixture(scope="module")
def dimension(spark):
    keys = ["hot", None, "unused", *(f"cold_{i}" for i in range(100))]
    return create_local_table(
        spark, [(key, f"about {key}") for key in keys], "key string, fact string"
    )


@pytest.fixture
def unmerged_partitions(setting):
    setting("spark.sql.shuffle.partitions", "32")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def max_partition_rows(df):
    return max(
        Counter(
            df.withColumn("partition", spark_partition_id()).toArrow()["partition"]
        ).values()
    )


def test_small_tables_have_no_hot_keys(rows):
    assert len(KeyedRows.of(rows, ["key"]).parts) == 1


def test_empty_table_has_no_hot_keys(rows, split_hot_keys):
    assert not HotKeys.find(rows.where("row_id < 0"), ["key"])


def test_sampling_detects_hot_keys_including_null(rows, setting):
    setting(MIN_PIECE_ROWS.name, "500")
    hot_keys = HotKeys.find(rows, ["key"])
    assert {row.key for row in rows.where(hot_keys.is_hot()).collect()} == {"hot", None}
    assert hot_keys.total_rows == pytest.approx(NUM_ROWS, rel=0.2)


def test_hot_key_count_is_bounded_by_partition_count(rows, split_hot_keys):
    assert not HotKeys.find(rows.withColumn("key", col("row_id") % 17), ["key"])
    assert (
        len(HotKeys.find(rows.withColumn("key", col("row_id") % 15), ["key"]).pieces)
        == 15
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_matches_regular_join(rows, dimension, split_hot_keys, how):
    actual_df = lookup(rows, dimension, HotKeys.find(rows, ["key"]), ["row_id"], how)
    assert_same_table(actual_df.toArrow(), rows.join(dimension, "key", how).toArrow())


def test_lookup_rejects_mismatched_join_key_types(rows, split_hot_keys):
    sides_df = rows.select(col("side").cast("bigint")).distinct()
    with pytest.raises(ValueError, match="same types"):
        lookup(rows, sides_df, HotKeys.find(rows, ["side"]), ["row_id"])


def test_lookup_reduces_partition_skew(
    rows, dimension, split_hot_keys, unmerged_partitions
):
    assert max_partition_rows(rows.join(dimension, "key", "left")) > 0.3 * NUM_ROWS
    assert (
        max_partition_rows(
            lookup(rows, dimension, HotKeys.find(rows, ["key"]), ["row_id"])
        )
        < 0.15 * NUM_ROWS
    )


ORDER_COLUMNS = ["time", "row_id"]


def _words(groups):
    return groups.with_rows(
        groups.rows.withColumns({"word": col("row_id").cast("string"), "words": lit(1)})
    )


COMPUTATIONS = {
    "previous": lambda groups: groups.with_previous(
        ORDER_COLUMNS, before=col("value"), before_id=col("row_id")
    ).rows,
    "running totals": lambda groups: groups.with_running_totals(
        ORDER_COLUMNS, total=col("value"), place=lit(1)
    ).rows,
    "aggregates": lambda groups: groups.with_aggregates(
        most=F.max("value"), size=count("*")
    ).rows,
    "subgroups": lambda groups: groups.within("side")
    .with_running_totals(ORDER_COLUMNS, place=lit(1))
    .rows,
    "text": lambda groups: _words(groups).concatenate(
        ORDER_COLUMNS, ["word"], " ", "words"
    ),
}


@pytest.mark.parametrize("name", COMPUTATIONS)
def test_split_groups_match_regular_groups(rows, split_hot_keys, name):
    keyed = KeyedRows.of(rows, ["key"])
    assert len(keyed.parts) == 2
    compute = COMPUTATIONS[name]
    assert_same_table(
        keyed.per_part(compute).toArrow(),
        compute(RegularGroups(rows, ["key"])).toArrow(),
    )


def test_per_part_join_matches_regular_join(rows, dimension, split_hot_keys):
    joined_df = KeyedRows.of(rows, ["key"]).per_part(
        lambda groups: groups.join(dimension, "left").rows
    )
    assert_same_table(
        joined_df.toArrow(), rows.join(dimension, "key", "left").toArrow()
    )


def test_handles_empty_hot_part_after_filter(rows, split_hot_keys):
    is_cold = col("key").startswith("cold")
    compute = COMPUTATIONS["previous"]
    actual_df = KeyedRows.of(rows, ["key"]).where(is_cold).per_part(compute)
    assert_same_table(
        actual_df.toArrow(),
        compute(RegularGroups(rows.where(is_cold), ["key"])).toArrow(),
    )


def test_split_windows_reduce_partition_skew(rows, split_hot_keys, unmerged_partitions):
    compute = COMPUTATIONS["running totals"]
    assert max_partition_rows(compute(RegularGroups(rows, ["key"]))) > 0.3 * NUM_ROWS
    assert (
        max_partition_rows(KeyedRows.of(rows, ["key"]).per_part(compute))
        < 0.15 * NUM_ROWS
    )


def test_small_hot_key_splits_are_not_coalesced(rows, split_hot_keys):
    _, hot_part = KeyedRows.of(rows, ["key"]).parts
    assert max_partition_rows(COMPUTATIONS["running totals"](hot_part)) < 0.1 * NUM_ROWS


def test_cache_is_released_on_failure(rows, split_hot_keys):
    with pytest.raises(RuntimeError), KeyedRows.of(rows, ["key"]).cached() as cached:
        assert cached.rows.count() == NUM_ROWS
        assert all(part.rows.storageLevel.useDisk for part in cached.parts)
        raise RuntimeError
    assert all(part.rows.storageLevel == StorageLevel.NONE for part in cached.parts)
