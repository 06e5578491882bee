"""Test broadcast lookups of frequent keys and partition-local sparse vector assembly. All data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from cardscope.operators import hot_keys
from cardscope.runtime.settings import TASK_ROWS
from cardscope.sources.vector_store import collect_sparse_entries


@pytest.mark.parametrize(
    ("how", "common", "shuffled"),
    [("left", 5, [200]), ("inner", 5, [200]), ("left", 500, [])],
)
def test_skew_aware_lookup_shuffles_only_rare_keys(
    spark, setting, monkeypatch, how, common, shuffled
):
    setting(TASK_ROWS.name, "800")
    fact_df = spark.range(2000).withColumn(
        "key", expr("IF(id < 1800, id % 3, nullif(id, 1999))")
    )
    dimension_df = fact_df.where("key < 1900").groupBy("key").count()
    row_counts, original_lookup = [], hot_keys.lookup
    monkeypatch.setattr(hot_keys, "_COMMON_KEYS", common)
    monkeypatch.setattr(
        hot_keys,
        "lookup",
        lambda df, *args: row_counts.append(df.count()) or original_lookup(df, *args),
    )
    joined_df = hot_keys.skew_aware_lookup(
        fact_df, dimension_df, ["key"], "count", ["id"], how
    )
    assert Counter(joined_df.collect()) == Counter(
        fact_df.join(dimension_df, "key", how).collect()
    )
    assert row_counts == shuffled


@pytest.mark.parametrize("batch", [1, 7, 10_000])
def test_sparse_entries_are_complete_and_sorted_across_batch_boundaries(
    spark, setting, batch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    df = (
        spark.range(60)
        .selectExpr("id", "string(nullif(id % 4, 3)) AS key", "id % 4 AS own")
        .repartition(2, "key")
    )
    indices = [expr("IF(own = 2, NULL, 200 - id)"), col("id")]
    values = [col("id"), expr("IF(own = 2, NULL, 0.5)")]
    expected = []
    for key_index, key in enumerate(["0", "1", "2", None]):
        ids = [] if key_index == 2 else range(key_index, 60, 4)
        entries = dict(
            sorted([*((200 - i, i) for i in ids if i), *((i, 0.5) for i in ids)])
        )
        expected.append((key, key_index, list(entries), list(entries.values())))
    assert (
        sorted(
            collect_sparse_entries(df, "key", ["own"], indices, values).collect(),
            key=lambda row: row.own,
        )
        == expected
    )
